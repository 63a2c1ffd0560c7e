WITH addressed AS (
    SELECT user_id,
           registration_date,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
           (SELECT count(*) FROM channels c WHERE c.user_id = u.user_id) AS owned
    FROM users u
), judged AS (
    SELECT user_id,
           first_value(user_id) OVER (PARTITION BY address ORDER BY registration_date, user_id) AS survivor,
           CASE WHEN address = '' OR count(*) OVER (PARTITION BY address) = 1 THEN 'single'
                WHEN sum(owned) OVER (PARTITION BY address) > 1 THEN 'blocked'
                WHEN user_id = survivor THEN 'survivor'
                ELSE 'merged' END AS outcome
    FROM addressed
), decided AS (
    SELECT user_id, outcome, if(outcome = 'merged', survivor, user_id) AS final_user_id FROM judged
)
SELECT *,
       (SELECT count(*) FROM channels JOIN decided o USING (user_id) WHERE o.final_user_id = d.user_id) AS channel_count,
       (SELECT count(*) FROM messages JOIN decided o USING (user_id) WHERE o.final_user_id = d.user_id) AS message_count,
       (SELECT count(*) FROM subscriptions JOIN decided o USING (user_id) WHERE o.final_user_id = d.user_id)
           AS subscription_count
FROM decided d
