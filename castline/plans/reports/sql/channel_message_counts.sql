SELECT c.channel_name, count(*) AS message_count
FROM channels AS c
JOIN chats USING (channel_id)
JOIN messages USING (chat_id)
GROUP BY ALL
