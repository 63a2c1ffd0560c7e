WITH dormant AS (
    SELECT user_id FROM users WHERE registration_date < TIMESTAMP '2024-02-29'
    EXCEPT SELECT user_id FROM messages WHERE timestamp >= TIMESTAMP '2024-02-29'
    EXCEPT SELECT user_id FROM subscriptions WHERE subscription_date >= TIMESTAMP '2024-02-29'
    EXCEPT SELECT user_id FROM channels JOIN streams USING (channel_id) WHERE start_datetime >= TIMESTAMP '2024-02-29'
),
their_channels AS (SELECT channel_id FROM channels WHERE user_id IN (FROM dormant)),
their_chats AS (SELECT chat_id FROM chats WHERE channel_id IN (FROM their_channels)),
their_streams AS (SELECT stream_id FROM streams WHERE channel_id IN (FROM their_channels)),
counted (table_name, rows_before, rows_removed) AS (
    SELECT 'users', count(*), (SELECT count(*) FROM dormant) FROM users
    UNION ALL SELECT 'channels', count(*), (SELECT count(*) FROM their_channels) FROM channels
    UNION ALL SELECT 'chats', count(*), (SELECT count(*) FROM their_chats) FROM chats
    UNION ALL SELECT 'games', count(*), 0 FROM games
    UNION ALL SELECT 'streams', count(*), (SELECT count(*) FROM their_streams) FROM streams
    UNION ALL
    SELECT 'messages', count(*), count(*) FILTER (user_id IN (FROM dormant) OR chat_id IN (FROM their_chats))
    FROM messages
    UNION ALL
    SELECT 'subscriptions', count(*), count(*) FILTER (user_id IN (FROM dormant) OR channel_id IN (FROM their_channels))
    FROM subscriptions
    UNION ALL SELECT 'stream_games', count(*), count(*) FILTER (stream_id IN (FROM their_streams)) FROM stream_games
)
SELECT *, rows_before - rows_removed AS rows_after FROM counted
