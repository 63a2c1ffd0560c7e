WITH largest (table_name, id) AS (
    SELECT 'users', max(user_id) FROM users
    UNION ALL SELECT 'channels', max(channel_id) FROM channels
    UNION ALL SELECT 'chats', max(chat_id) FROM chats
    UNION ALL SELECT 'games', max(game_id) FROM games
    UNION ALL SELECT 'streams', max(stream_id) FROM streams
    UNION ALL SELECT 'messages', max(message_id) FROM messages
    UNION ALL SELECT 'subscriptions', max(subscription_id) FROM subscriptions
)
SELECT row_no, table_name, coalesce(id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY row_no) AS new_id
FROM load_rows
JOIN largest USING (table_name)
