SELECT u.username, u.registration_date
FROM users AS u
