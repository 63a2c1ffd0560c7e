SELECT if(timestamp < TIMESTAMP '2024-02-29', 'archive', 'live') AS store,
       date_trunc('month', timestamp)::DATE AS month_start,
       count(*) AS message_count,
       min(message_id) AS min_message_id,
       max(message_id) AS max_message_id,
       sum(length(message_text))::BIGINT AS total_chars
FROM messages
GROUP BY ALL
