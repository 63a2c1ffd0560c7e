WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, left(email, 255) AS email, left(login, 255) AS login,
           (registration_date IS NOT NULL
            AND length(rtrim(username, ' ')) <= 255 AND length(rtrim(signups.email, ' ')) <= 255
            AND length(rtrim(signups.login, ' ')) <= 255 AND length(rtrim(password, ' ')) <= 255) IS TRUE AS is_valid
    FROM signups
),
queue AS (
    SELECT *, row_number() OVER (ORDER BY request_id) AS turn
    FROM requests
    WHERE is_valid AND email NOT IN (SELECT email FROM users) AND login NOT IN (SELECT login FROM users)
),
served (turn, request_id, email, login, accepted) USING KEY (turn) AS (
    SELECT turn, request_id, email, login, true FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.turn, q.request_id, q.email, q.login,
           NOT EXISTS (FROM recurring.served AS s WHERE s.accepted AND (s.email = q.email OR s.login = q.login))
    FROM served
    JOIN queue AS q ON q.turn = served.turn + 1
),
keyed AS (
    SELECT request_id,
           (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY request_id) AS user_id
    FROM served
    WHERE accepted
)
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN user_id IS NULL THEN 'taken' ELSE 'accepted' END AS outcome,
       user_id
FROM requests
LEFT JOIN keyed USING (request_id)
