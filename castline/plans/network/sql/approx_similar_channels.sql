WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT channel_id, user_id FROM subscriptions)
    QUALIFY size >= 5
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience AS a
JOIN audience AS b USING (user_id)
WHERE a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING jaccard >= 0.5
