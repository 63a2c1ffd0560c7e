WITH stored AS (
    SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'channels' AS table_name, * FROM channels
    UNION ALL BY NAME SELECT 'chats' AS table_name, * FROM chats
    UNION ALL BY NAME SELECT 'games' AS table_name, * FROM games
    UNION ALL BY NAME SELECT 'streams' AS table_name, * FROM streams
    UNION ALL BY NAME SELECT 'messages' AS table_name, * FROM messages
    UNION ALL BY NAME SELECT 'subscriptions' AS table_name, * FROM subscriptions
    UNION ALL BY NAME SELECT 'stream_games' AS table_name, * FROM stream_games
),
offered AS (
    SELECT * REPLACE (
               if(length(rtrim(email, ' ')) <= 255, left(email, 255), email) AS email,
               if(length(rtrim(login, ' ')) <= 255, left(login, 255), login) AS login,
               if(length(rtrim(channel_name, ' ')) <= 255, left(channel_name, 255), channel_name) AS channel_name
           ),
           CASE table_name
               WHEN 'users' THEN user_id IS NOT NULL AND registration_date IS NOT NULL
                   AND length(rtrim(username, ' ')) <= 255 AND length(rtrim(email, ' ')) <= 255
                   AND length(rtrim(login, ' ')) <= 255 AND length(rtrim(password, ' ')) <= 255
               WHEN 'channels' THEN channel_id IS NOT NULL AND user_id IS NOT NULL
                   AND length(rtrim(channel_name, ' ')) <= 255
               WHEN 'chats' THEN chat_id IS NOT NULL AND channel_id IS NOT NULL
               WHEN 'games' THEN game_id IS NOT NULL
                   AND length(rtrim(game_name, ' ')) <= 255 AND length(rtrim(coalesce(genre, ''), ' ')) <= 100
               WHEN 'streams' THEN stream_id IS NOT NULL AND channel_id IS NOT NULL AND start_datetime IS NOT NULL
                   AND length(rtrim(stream_title, ' ')) <= 255 AND coalesce(status IN ('Active', 'Completed'), true)
               WHEN 'messages' THEN message_id IS NOT NULL AND chat_id IS NOT NULL AND user_id IS NOT NULL
                   AND message_text IS NOT NULL AND timestamp IS NOT NULL
               WHEN 'subscriptions' THEN subscription_id IS NOT NULL AND user_id IS NOT NULL
                   AND channel_id IS NOT NULL AND subscription_date IS NOT NULL
                   AND coalesce(subscription_status IN ('Active', 'Inactive'), true)
                   AND coalesce(subscription_level IN ('Follower', 'Subscriber'), true)
               WHEN 'stream_games' THEN stream_id IS NOT NULL AND game_id IS NOT NULL AND started_at IS NOT NULL
           END IS TRUE AS is_sound
    FROM load_rows
),
pooled AS (
    SELECT row_no, batch_id,
           CASE table_name
               WHEN 'users' THEN ['user ' || user_id, 'email ' || email, 'login ' || login]
               WHEN 'channels' THEN ['channel ' || channel_id, 'name ' || channel_name, 'owner ' || user_id]
               WHEN 'chats' THEN ['chat ' || chat_id]
               WHEN 'games' THEN ['game ' || game_id]
               WHEN 'streams' THEN ['stream ' || stream_id]
               WHEN 'messages' THEN ['message ' || message_id]
               WHEN 'subscriptions' THEN ['subscription ' || subscription_id]
               WHEN 'stream_games' THEN ['link ' || stream_id || ' ' || game_id]
           END AS claimed,
           CASE table_name
               WHEN 'channels' THEN ['user ' || user_id]
               WHEN 'chats' THEN ['channel ' || channel_id]
               WHEN 'streams' THEN ['channel ' || channel_id]
               WHEN 'messages' THEN ['chat ' || chat_id, 'user ' || user_id]
               WHEN 'subscriptions' THEN ['user ' || user_id, 'channel ' || channel_id]
               WHEN 'stream_games' THEN ['stream ' || stream_id, 'game ' || game_id]
           END AS needed
    FROM (FROM offered UNION ALL BY NAME FROM stored)
),
-- A stored row has no batch.
claims AS (SELECT row_no, batch_id, unnest(claimed) AS claim FROM pooled),
needs AS (SELECT row_no, batch_id, unnest(needed) AS claim FROM pooled WHERE batch_id IS NOT NULL),
bad AS (
    SELECT row_no FROM offered WHERE NOT is_sound
    UNION
    SELECT row_no FROM needs AS n
    WHERE NOT EXISTS (FROM claims WHERE claim = n.claim AND coalesce(batch_id = n.batch_id, true))
    UNION
    SELECT row_no FROM claims AS c
    WHERE batch_id IS NOT NULL
      AND EXISTS (FROM claims WHERE claim = c.claim AND coalesce(batch_id = c.batch_id AND row_no < c.row_no, true))
),
batches AS (
    SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (row_no IN (FROM bad)) AS bad_rows
    FROM offered
    GROUP BY batch_id
),
conflicts AS (
    SELECT batch_id FROM claims JOIN batches USING (batch_id)
    WHERE bad_rows = 0
    QUALIFY batch_id > min(batch_id) OVER (PARTITION BY claim)
),
judged AS (
    SELECT *,
           CASE WHEN bad_rows > 0 THEN 'invalid'
                WHEN batch_id IN (FROM conflicts) THEN 'conflict'
                ELSE 'committed'
           END AS outcome
    FROM batches
)
SELECT *, if(outcome = 'committed', offered_rows, 0) AS written_rows FROM judged
