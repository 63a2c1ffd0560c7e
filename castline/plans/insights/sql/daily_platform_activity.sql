WITH events (activity_date, kind) AS (
    SELECT registration_date::DATE, 'user' FROM users
    UNION ALL SELECT start_datetime::DATE, 'stream' FROM streams
    UNION ALL SELECT subscription_date::DATE, 'subscription' FROM subscriptions
    UNION ALL SELECT timestamp::DATE, 'message' FROM messages
)
SELECT activity_date,
       count(*) FILTER (kind = 'user') AS registrations,
       count(*) FILTER (kind = 'stream') AS streams_started,
       count(*) FILTER (kind = 'subscription') AS new_subscriptions,
       count(*) FILTER (kind = 'message') AS message_count,
       (SELECT count(DISTINCT user_id) FROM messages WHERE timestamp::DATE = activity_date) AS chatters,
       (SELECT count(DISTINCT user_id) FROM messages
        WHERE timestamp::DATE BETWEEN activity_date - 6 AND activity_date) AS chatters_7d
FROM events
GROUP BY activity_date
