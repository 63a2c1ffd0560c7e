SELECT 'messages' AS table_name,
       'message_id,chat_id,user_id,message_text,timestamp' AS column_names,
       count(*) AS rows_before,
       0::BIGINT AS rows_after,
       coalesce(max(message_id), 0) + 1 AS next_key_before,
       1::BIGINT AS next_key_after
FROM messages
