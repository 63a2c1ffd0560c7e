WITH joined AS (
    SELECT channel_id, user_id, date_trunc('month', min(subscription_date))::DATE AS month_start
    FROM subscriptions
    GROUP BY ALL
),
months AS (
    SELECT channel_id, month_start, count(*) AS new_subscribers,
           (SELECT count(*) FROM joined WHERE channel_id = j.channel_id AND month_start < j.month_start) AS earlier
    FROM joined AS j
    GROUP BY channel_id, month_start
)
SELECT channel_id, month_start, new_subscribers,
       earlier + new_subscribers AS total_subscribers,
       new_subscribers / nullif(earlier, 0) AS growth_rate
FROM months
