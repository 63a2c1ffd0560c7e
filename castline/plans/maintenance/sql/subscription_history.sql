WITH entries AS (
    SELECT *, 0 AS stage, subscription_date AS changed_at, false AS is_deleted FROM subscriptions
    UNION BY NAME
    SELECT *, 1 AS stage FROM subscription_changes
),
periods AS (
    SELECT *,
           (count(*) FILTER (NOT is_deleted) OVER lineup)::INT AS version,
           lead(changed_at) OVER lineup AS valid_to
    FROM entries
    WINDOW lineup AS (PARTITION BY subscription_id ORDER BY stage, changed_at, change_id)
)
SELECT subscription_id, version, channel_id, subscription_status, subscription_level,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_deleted
