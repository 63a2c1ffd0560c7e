WITH authors AS (
    SELECT channel_id, user_id, count(*) AS message_count FROM messages JOIN chats USING (chat_id) GROUP BY ALL
)
SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY message_count DESC, user_id))::INT AS place,
       user_id,
       username,
       message_count,
       message_count / sum(message_count) OVER (PARTITION BY channel_id) AS message_share
FROM authors
LEFT JOIN users USING (user_id)
QUALIFY place <= 3
