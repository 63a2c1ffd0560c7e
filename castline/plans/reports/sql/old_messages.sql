SELECT m.*
FROM messages AS m
WHERE m.timestamp < TIMESTAMP '2024-02-29'
