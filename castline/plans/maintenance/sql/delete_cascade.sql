WITH blockers (user_id, table_name, id) AS (
    SELECT user_id, 'messages', message_id FROM messages
    UNION SELECT user_id, 'subscriptions', subscription_id FROM subscriptions
    UNION SELECT c.user_id, 'subscriptions', subscription_id FROM subscriptions JOIN channels AS c USING (channel_id)
    UNION SELECT user_id, 'chats', chat_id FROM chats JOIN channels USING (channel_id)
    UNION SELECT user_id, 'streams', stream_id FROM streams JOIN channels USING (channel_id)
),
requests AS (
    SELECT user_id,
           (SELECT count(*) FROM channels AS c WHERE c.user_id = u.user_id) AS owned_channels,
           (SELECT count(*) FROM blockers AS b WHERE b.user_id = u.user_id) AS blocking_rows
    FROM users AS u
    WHERE registration_date < TIMESTAMP '2024-02-29'
)
SELECT *, blocking_rows = 0 AS deleted FROM requests
