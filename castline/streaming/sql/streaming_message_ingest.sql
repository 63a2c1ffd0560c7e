SELECT DISTINCT message_id, chat_id, user_id, message_text, timestamp,
       CASE WHEN message_id IN (SELECT message_id FROM messages) THEN 'already_stored'
            WHEN chat_id IS NULL OR user_id IS NULL OR message_text IS NULL OR timestamp IS NULL THEN 'not_null'
            WHEN chat_id NOT IN (SELECT chat_id FROM chats) THEN 'unknown_chat'
            WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
            ELSE 'appended'
       END AS outcome
FROM message_feed
