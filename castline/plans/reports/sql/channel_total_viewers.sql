SELECT c.channel_name, sum(s.viewers)::BIGINT AS total_viewers
FROM channels AS c
JOIN streams AS s USING (channel_id)
WHERE c.channel_name = 'Korvane Live'
GROUP BY ALL
