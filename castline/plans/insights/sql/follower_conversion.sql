WITH follows AS (
    SELECT channel_id, user_id, min(subscription_date) AS followed_at
    FROM subscriptions
    WHERE subscription_level = 'Follower'
    GROUP BY ALL
),
waits AS (
    SELECT channel_id,
           epoch_us((SELECT min(subscription_date) FROM subscriptions
                     WHERE channel_id = f.channel_id AND user_id = f.user_id
                       AND subscription_level = 'Subscriber' AND subscription_date > f.followed_at))
           - epoch_us(followed_at) AS micros
    FROM follows AS f
)
SELECT channel_id, count(*) AS followers, count(micros) AS converted,
       count(micros) / count(*) AS conversion_rate, median(micros) / 86400e6 AS median_days
FROM waits
GROUP BY ALL
