WITH deciding AS (
    SELECT * FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM subscriptions ANTI JOIN deciding USING (subscription_id)
UNION ALL
SELECT subscription_id, user_id, channel_id, subscription_date, subscription_status, subscription_level,
       if(subscription_id IN (SELECT subscription_id FROM subscriptions), 'updated', 'inserted')
FROM deciding
WHERE NOT is_deleted
