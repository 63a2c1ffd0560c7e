WITH RECURSIVE owned AS (FROM channels SEMI JOIN users USING (user_id)),
links AS (
    SELECT c.user_id AS owner, s.user_id AS subscriber
    FROM (FROM subscriptions SEMI JOIN users USING (user_id)) AS s
    JOIN owned AS c USING (channel_id)
),
reached (user_id, hops, via_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, NULL::BIGINT FROM owned WHERE channel_name = 'Ulmet and Brisk'
    UNION ALL
    SELECT subscriber, min(hops) + 1, min(owner)
    FROM reached
    JOIN links ON owner = user_id
    WHERE subscriber NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY subscriber
)
SELECT * FROM reached
