WITH limits (table_name, column_name, max_length) AS (
    VALUES ('users', 'username', 255), ('users', 'email', 255), ('users', 'login', 255), ('users', 'password', 255),
           ('channels', 'channel_name', 255), ('games', 'game_name', 255), ('games', 'genre', 100),
           ('streams', 'stream_title', 255), ('streams', 'status', 20),
           ('subscriptions', 'subscription_status', 20), ('subscriptions', 'subscription_level', 50)
),
filled AS (
    UNPIVOT (SELECT row_no, table_name, COLUMNS(* EXCLUDE (row_no, table_name))::VARCHAR FROM load_rows)
    ON COLUMNS(* EXCLUDE (row_no, table_name)) INTO NAME column_name VALUE content
)
SELECT row_no, table_name, column_name, length(rtrim(content, ' '))::INT AS char_count, max_length
FROM filled
JOIN limits USING (table_name, column_name)
WHERE char_count > max_length
