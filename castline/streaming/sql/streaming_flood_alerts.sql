WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, timestamp) - to_seconds(unnest([0, 30])) AS window_start
    FROM (SELECT DISTINCT * FROM message_feed)
    WHERE chat_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT chat_id, user_id, window_start, count(*) AS message_count, count(DISTINCT message_text) AS distinct_texts
FROM windowed
GROUP BY ALL
HAVING message_count >= 10
