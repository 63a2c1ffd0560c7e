WITH pooled AS (
    SELECT * FROM load_rows
    UNION ALL BY NAME SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'channels' AS table_name, * FROM channels
    UNION ALL BY NAME SELECT 'chats' AS table_name, * FROM chats
    UNION ALL BY NAME SELECT 'games' AS table_name, * FROM games
    UNION ALL BY NAME SELECT 'streams' AS table_name, * FROM streams
    UNION ALL BY NAME SELECT 'messages' AS table_name, * FROM messages
    UNION ALL BY NAME SELECT 'subscriptions' AS table_name, * FROM subscriptions
    UNION ALL BY NAME SELECT 'stream_games' AS table_name, * FROM stream_games
),
ids AS (
    UNPIVOT (SELECT table_name, user_id, channel_id, chat_id, stream_id, game_id FROM pooled)
    ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE id
),
links (table_name, column_name, parent) AS (
    VALUES ('channels', 'user_id', 'users'), ('messages', 'user_id', 'users'), ('subscriptions', 'user_id', 'users'),
           ('chats', 'channel_id', 'channels'), ('streams', 'channel_id', 'channels'),
           ('subscriptions', 'channel_id', 'channels'), ('messages', 'chat_id', 'chats'),
           ('stream_games', 'stream_id', 'streams'), ('stream_games', 'game_id', 'games')
)
SELECT table_name, column_name, child.id AS missing_id, count(*) AS n_rows
FROM ids AS child
JOIN links USING (table_name, column_name)
WHERE NOT EXISTS (
    FROM ids AS p WHERE p.table_name = links.parent AND p.column_name = links.column_name AND p.id = child.id
)
GROUP BY ALL
