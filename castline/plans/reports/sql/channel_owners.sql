SELECT c.channel_name, u.username AS owner
FROM channels AS c
JOIN users AS u USING (user_id)
