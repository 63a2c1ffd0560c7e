SELECT u.user_id, u.username, count(*) AS subscription_count
FROM users AS u
JOIN subscriptions USING (user_id)
GROUP BY ALL
HAVING subscription_count > 1
