SELECT u.username
FROM users AS u
WHERE EXISTS (
    FROM subscriptions AS s
    JOIN channels AS c USING (channel_id)
    WHERE s.user_id = u.user_id AND c.channel_name = 'Ulmet and Brisk'
)
