SELECT m.chat_id, sum(length(m.message_text)) / count(*) AS avg_message_length
FROM messages AS m
GROUP BY ALL
