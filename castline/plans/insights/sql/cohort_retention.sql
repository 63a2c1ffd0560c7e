WITH members AS (
    SELECT *, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, timestamp::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM members
JOIN messages USING (user_id)
WHERE timestamp >= registration_date
GROUP BY cohort_month, months_since, cohort_size
