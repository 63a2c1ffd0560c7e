WITH pooled AS (
    SELECT * FROM load_rows
    UNION ALL BY NAME SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'channels' AS table_name, * FROM channels
    UNION ALL BY NAME SELECT 'chats' AS table_name, * FROM chats
    UNION ALL BY NAME SELECT 'games' AS table_name, * FROM games
    UNION ALL BY NAME SELECT 'streams' AS table_name, * FROM streams
    UNION ALL BY NAME SELECT 'messages' AS table_name, * FROM messages
    UNION ALL BY NAME SELECT 'subscriptions' AS table_name, * FROM subscriptions
    UNION ALL BY NAME SELECT 'stream_games' AS table_name, * FROM stream_games
),
keyed AS (
    SELECT table_name,
           CASE table_name
               WHEN 'users' THEN [user_id] WHEN 'channels' THEN [channel_id] WHEN 'chats' THEN [chat_id]
               WHEN 'games' THEN [game_id] WHEN 'streams' THEN [stream_id] WHEN 'messages' THEN [message_id]
               WHEN 'subscriptions' THEN [subscription_id] WHEN 'stream_games' THEN [stream_id, game_id]
           END AS parts
    FROM pooled
)
SELECT table_name,
       array_to_string([coalesce(part::VARCHAR, 'null') FOR part IN parts], ',') AS row_key,
       count(*) AS n_rows
FROM keyed
WHERE parts IS NOT NULL
GROUP BY table_name, parts
HAVING n_rows > 1 OR list_count(parts) < len(parts)
