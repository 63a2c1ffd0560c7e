WITH counted AS (
    SELECT message_id, chat_id, message_text, false AS is_new FROM messages
    UNION
    SELECT message_id, chat_id, message_text, true
    FROM message_feed
    ANTI JOIN messages USING (message_id)
    WHERE user_id IS NOT NULL AND message_text IS NOT NULL AND timestamp IS NOT NULL
)
SELECT channel_id, channel_name, count(*) AS message_count, count(*) FILTER (is_new) AS new_messages,
       avg(length(message_text)) AS avg_message_length
FROM counted
JOIN chats USING (chat_id)
JOIN channels USING (channel_id)
GROUP BY ALL
