WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER author + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM message_feed)
    WHERE chat_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW author AS (PARTITION BY chat_id, user_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY chat_id, user_id ORDER BY timestamp) AS gaps FROM marked
)
SELECT chat_id, user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS message_count
FROM numbered
GROUP BY chat_id, user_id, gaps
