WITH stored AS (
    SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'channels' AS table_name, * FROM channels
    UNION ALL BY NAME SELECT 'chats' AS table_name, * FROM chats
    UNION ALL BY NAME SELECT 'games' AS table_name, * FROM games
    UNION ALL BY NAME SELECT 'streams' AS table_name, * FROM streams
    UNION ALL BY NAME SELECT 'messages' AS table_name, * FROM messages
    UNION ALL BY NAME SELECT 'subscriptions' AS table_name, * FROM subscriptions
    UNION ALL BY NAME SELECT 'stream_games' AS table_name, * FROM stream_games
),
layouts (table_name, key, compared) AS (
    VALUES ('users', ['user_id'], ['username', 'email', 'login', 'password', 'registration_date']),
           ('channels', ['channel_id'], ['channel_name', 'channel_description', 'user_id']),
           ('chats', ['chat_id'], ['channel_id', 'chat_rules', 'is_private']),
           ('games', ['game_id'], ['game_name', 'genre']),
           ('streams', ['stream_id'], ['channel_id', 'stream_title', 'start_datetime', 'end_datetime', 'status', 'viewers']),
           ('messages', ['message_id'], ['chat_id', 'user_id', 'message_text', 'timestamp']),
           ('subscriptions', ['subscription_id'],
            ['user_id', 'channel_id', 'subscription_date', 'subscription_status', 'subscription_level']),
           ('stream_games', ['stream_id', 'game_id'], ['started_at', 'ended_at'])
),
sides AS (
    SELECT true AS is_stored, table_name, to_json(stored) AS cells FROM stored
    UNION ALL
    SELECT false, table_name, to_json(backup_rows) FROM backup_rows
),
versions AS (
    SELECT DISTINCT is_stored, table_name, compared,
           [coalesce(json_extract_string(cells, name), 'null') FOR name IN key] AS parts,
           [json_extract_string(cells, name) FOR name IN compared] AS cells
    FROM sides JOIN layouts USING (table_name)
),
keyed AS (
    SELECT table_name, compared, parts,
           count(*) FILTER (NOT is_stored) AS old_versions,
           any_value(cells) FILTER (NOT is_stored) AS old_cells,
           any_value(cells) FILTER (is_stored) AS new_cells
    FROM versions
    GROUP BY table_name, compared, parts
),
judged AS (
    SELECT *,
           [compared[i] FOR i IN range(1, len(compared) + 1) IF old_cells[i] IS DISTINCT FROM new_cells[i]] AS changed,
           CASE WHEN list_contains(parts, 'null') OR old_versions > 1 THEN 'ambiguous'
                WHEN old_cells IS NULL THEN 'inserted'
                WHEN new_cells IS NULL THEN 'deleted'
                WHEN len(changed) > 0 THEN 'updated'
           END AS change_type
    FROM keyed
)
SELECT table_name, array_to_string(parts, ',') AS row_key, change_type,
       CASE WHEN change_type = 'updated' THEN array_to_string(changed, ',') END AS changed_columns
FROM judged
WHERE change_type IS NOT NULL
