WITH counted AS (
    SELECT c.channel_name,
           (SELECT count(*) FROM subscriptions AS s WHERE s.channel_id = c.channel_id) AS subscribed,
           (SELECT count(*) FROM streams AS s WHERE s.channel_id = c.channel_id) AS broadcast
    FROM channels AS c
)
SELECT channel_name, sum(subscribed)::BIGINT AS subscriber_count, sum(broadcast)::BIGINT AS stream_count
FROM counted
GROUP BY ALL
ORDER BY subscriber_count DESC, channel_name
