WITH pooled AS (
    SELECT 'streams' AS table_name, * FROM streams
    UNION ALL BY NAME SELECT 'subscriptions' AS table_name, * FROM subscriptions
    UNION ALL BY NAME SELECT * FROM load_rows
),
bad (table_name, column_name, bad_value) AS (
    SELECT table_name, 'status', status FROM pooled
    WHERE table_name = 'streams' AND status NOT IN ('Active', 'Completed')
    UNION ALL
    SELECT table_name, 'subscription_status', subscription_status FROM pooled
    WHERE table_name = 'subscriptions' AND subscription_status NOT IN ('Active', 'Inactive')
    UNION ALL
    SELECT table_name, 'subscription_level', subscription_level FROM pooled
    WHERE table_name = 'subscriptions' AND subscription_level NOT IN ('Follower', 'Subscriber')
)
SELECT *, count(*) AS n_rows FROM bad GROUP BY ALL
