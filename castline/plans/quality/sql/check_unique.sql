WITH pooled AS (
    SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'channels' AS table_name, * FROM channels
    UNION ALL BY NAME SELECT * FROM load_rows
),
held (table_name, column_name, content) AS (
    SELECT table_name, 'email', email FROM pooled WHERE table_name = 'users'
    UNION ALL SELECT table_name, 'login', login FROM pooled WHERE table_name = 'users'
    UNION ALL SELECT table_name, 'channel_name', channel_name FROM pooled WHERE table_name = 'channels'
    UNION ALL SELECT table_name, 'user_id', user_id::VARCHAR FROM pooled WHERE table_name = 'channels'
)
SELECT table_name,
       column_name,
       if(length(rtrim(content, ' ')) <= 255, left(content, 255), content) AS repeated_value,
       count(*) AS n_rows
FROM held
WHERE content IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
