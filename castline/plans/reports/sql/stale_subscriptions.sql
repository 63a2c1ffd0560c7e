SELECT s.*
FROM subscriptions AS s
WHERE s.subscription_date < TIMESTAMP '2024-02-29'
