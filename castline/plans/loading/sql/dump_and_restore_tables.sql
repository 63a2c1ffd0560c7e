-- Each table gets one blank row, which is subtracted again, so that an empty table is listed too.
WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM users UNION ALL BY NAME SELECT NULL AS user_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'channels' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM channels UNION ALL BY NAME SELECT NULL AS channel_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'chats' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM chats UNION ALL BY NAME SELECT NULL AS chat_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'games' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM games UNION ALL BY NAME SELECT NULL AS game_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'streams' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM streams UNION ALL BY NAME SELECT NULL AS stream_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'messages' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM messages UNION ALL BY NAME SELECT NULL AS message_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subscriptions' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM subscriptions UNION ALL BY NAME SELECT NULL AS subscription_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stream_games' AS table_name, *
    FROM (SELECT {content: COLUMNS(*)::VARCHAR, type: typeof(COLUMNS(*))}
          FROM (FROM stream_games UNION ALL BY NAME SELECT NULL AS stream_id))
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name,
       column_name,
       count(*) - 1 AS row_count,
       count(*) - 1 - count(cell.content) AS null_count,
       count(DISTINCT cell.content) AS distinct_count,
       if(any_value(cell.type) = 'VARCHAR', coalesce(sum(length(cell.content)), 0), NULL)::BIGINT AS total_chars,
       0::BIGINT AS changed_rows
FROM cells
GROUP BY table_name, column_name
