WITH deciding AS (
    SELECT * FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
),
present AS (
    SELECT channel_id FROM subscriptions ANTI JOIN deciding USING (subscription_id)
    UNION ALL
    SELECT channel_id FROM deciding WHERE NOT is_deleted
),
counts AS (
    SELECT channel_id,
           (SELECT count(*) FROM present WHERE channel_id = c.channel_id) AS subscriber_count,
           (SELECT count(*) FROM subscriptions WHERE channel_id = c.channel_id) AS stored_count
    FROM channels AS c
),
ranked AS (SELECT *, row_number() OVER (ORDER BY subscriber_count DESC, channel_id) AS place FROM counts)
SELECT channel_id, subscriber_count, subscriber_count - stored_count AS net_change,
       if(place <= 10, place::INT, NULL) AS top_place
FROM ranked
