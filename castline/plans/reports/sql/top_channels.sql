SELECT c.channel_name,
       (SELECT count(*) FROM subscriptions AS s WHERE s.channel_id = c.channel_id) AS subscriber_count
FROM channels AS c
ORDER BY subscriber_count DESC, c.channel_id
LIMIT 10
