SELECT s.stream_title, s.viewers
FROM streams AS s
WHERE s.status = 'Active'
