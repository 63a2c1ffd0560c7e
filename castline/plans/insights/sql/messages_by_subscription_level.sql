WITH standing AS (
    SELECT m.chat_id, c.is_private, m.user_id,
           (SELECT first(coalesce(subscription_level, 'Unknown') ORDER BY subscription_date DESC, subscription_id DESC)
            FROM subscriptions
            WHERE user_id = m.user_id AND channel_id = c.channel_id AND subscription_date <= m.timestamp) AS held
    FROM messages AS m
    JOIN chats AS c USING (chat_id)
)
SELECT chat_id, coalesce(held, 'None') AS level, is_private,
       count(*) AS message_count, count(DISTINCT user_id) AS chatters
FROM standing
GROUP BY ALL
