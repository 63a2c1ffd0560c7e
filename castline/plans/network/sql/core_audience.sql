WITH RECURSIVE pairs AS (SELECT DISTINCT user_id, channel_id FROM subscriptions),
peeled (step, user_id, channel_id, weakest) AS (
    SELECT 0, *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY channel_id)) FROM pairs
    UNION ALL
    SELECT step + 1, user_id, channel_id,
           least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY channel_id))
    FROM peeled
    WHERE weakest >= 3 AND (SELECT min(weakest) FROM peeled) < 3
),
core AS (FROM peeled WHERE weakest >= 3 AND step = (SELECT max(step) FROM peeled))
SELECT 'user' AS node_type, user_id AS node_id, count(*) AS core_degree FROM core GROUP BY ALL
UNION ALL
SELECT 'channel', channel_id, count(*) FROM core GROUP BY ALL
