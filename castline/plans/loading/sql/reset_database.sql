WITH stored (table_name, column_names, rows_before, next_key_before) AS (
    SELECT 'users', 'user_id,username,email,login,password,registration_date',
           count(*), coalesce(max(user_id), 0) + 1 FROM users
    UNION ALL
    SELECT 'channels', 'channel_id,channel_name,channel_description,user_id',
           count(*), coalesce(max(channel_id), 0) + 1 FROM channels
    UNION ALL
    SELECT 'chats', 'chat_id,channel_id,chat_rules,is_private', count(*), coalesce(max(chat_id), 0) + 1 FROM chats
    UNION ALL
    SELECT 'games', 'game_id,game_name,genre', count(*), coalesce(max(game_id), 0) + 1 FROM games
    UNION ALL
    SELECT 'streams', 'stream_id,channel_id,stream_title,start_datetime,end_datetime,status,viewers',
           count(*), coalesce(max(stream_id), 0) + 1 FROM streams
    UNION ALL
    SELECT 'messages', 'message_id,chat_id,user_id,message_text,timestamp',
           count(*), coalesce(max(message_id), 0) + 1 FROM messages
    UNION ALL
    SELECT 'subscriptions',
           'subscription_id,user_id,channel_id,subscription_date,subscription_status,subscription_level',
           count(*), coalesce(max(subscription_id), 0) + 1 FROM subscriptions
    UNION ALL
    SELECT 'stream_games', 'stream_id,game_id,started_at,ended_at', count(*), NULL FROM stream_games
)
SELECT table_name, column_names, rows_before, 0::BIGINT AS rows_after, next_key_before,
       if(next_key_before IS NULL, NULL, 1::BIGINT) AS next_key_after
FROM stored
