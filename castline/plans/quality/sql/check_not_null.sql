WITH required (table_name, names) AS (
    VALUES ('users', ['user_id', 'username', 'email', 'login', 'password', 'registration_date']),
           ('channels', ['channel_id', 'channel_name', 'user_id']),
           ('chats', ['chat_id', 'channel_id']),
           ('games', ['game_id', 'game_name']),
           ('streams', ['stream_id', 'channel_id', 'stream_title', 'start_datetime']),
           ('messages', ['message_id', 'chat_id', 'user_id', 'message_text', 'timestamp']),
           ('subscriptions', ['subscription_id', 'user_id', 'channel_id', 'subscription_date']),
           ('stream_games', ['stream_id', 'game_id', 'started_at'])
),
filled AS (
    UNPIVOT (SELECT row_no, table_name, COLUMNS(* EXCLUDE (row_no, table_name))::VARCHAR FROM load_rows)
    ON COLUMNS(* EXCLUDE (row_no, table_name)) INTO NAME column_name VALUE content
)
SELECT row_no, table_name, unnest(names) AS column_name FROM load_rows JOIN required USING (table_name)
EXCEPT
SELECT row_no, table_name, column_name FROM filled
