SELECT message_id, chat_id, user_id, message_text, timestamp
FROM messages
