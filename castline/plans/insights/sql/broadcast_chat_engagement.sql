WITH attributed AS (
    SELECT stream_id, user_id, timestamp
    FROM messages
    JOIN chats USING (chat_id)
    JOIN streams USING (channel_id)
    WHERE timestamp >= start_datetime AND timestamp < coalesce(end_datetime, start_datetime + INTERVAL 8 HOURS)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY start_datetime DESC, stream_id DESC) = 1
),
paced AS (
    SELECT *, count(*) OVER (PARTITION BY stream_id, date_trunc('minute', timestamp)) AS in_minute FROM attributed
)
SELECT stream_id, channel_id, count(timestamp) AS message_count, count(DISTINCT user_id) AS chatters,
       coalesce(max(in_minute), 0) AS peak_minute_messages
FROM streams
LEFT JOIN paced USING (stream_id)
GROUP BY ALL
