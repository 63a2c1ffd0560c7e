SELECT user_id, channel_id, subscription_id, subscription_date, subscription_status, subscription_level,
       min(subscription_date) OVER pair AS first_date,
       count(*) OVER pair AS merged_rows
FROM subscriptions
WINDOW pair AS (PARTITION BY user_id, channel_id)
QUALIFY row_number() OVER (pair ORDER BY subscription_date DESC, subscription_id DESC) = 1
