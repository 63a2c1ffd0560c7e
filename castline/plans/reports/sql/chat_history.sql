SELECT m.message_text, m.timestamp, u.username
FROM messages AS m
JOIN users AS u USING (user_id)
WHERE m.chat_id = 4
ORDER BY m.timestamp, m.message_id
