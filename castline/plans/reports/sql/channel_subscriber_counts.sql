SELECT c.channel_name, count(*) AS subscriber_count
FROM channels AS c
JOIN subscriptions USING (channel_id)
GROUP BY ALL
