SELECT chat_id,
       time_bucket(INTERVAL 5 MINUTES, timestamp) AS window_start,
       count(*) AS message_count,
       count(DISTINCT user_id) AS chatters,
       count(*) FILTER (received_at > timestamp + INTERVAL 10 MINUTES) AS late_count
FROM (SELECT DISTINCT * FROM message_feed)
WHERE chat_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
