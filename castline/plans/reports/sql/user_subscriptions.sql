SELECT u.username, c.channel_name, s.subscription_date
FROM users AS u
JOIN subscriptions AS s USING (user_id)
JOIN channels AS c USING (channel_id)
WHERE u.username = 'tavlom42'
