WITH decided AS (
    SELECT *, if(subscription_date < TIMESTAMP '2024-02-29', 'Inactive', subscription_status) AS new_status
    FROM subscriptions
)
SELECT subscription_id, user_id, channel_id, subscription_date, new_status AS subscription_status, subscription_level,
       new_status IS DISTINCT FROM decided.subscription_status AS changed
FROM decided
