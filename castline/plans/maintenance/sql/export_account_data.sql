SELECT user_id,
       email,
       (SELECT count(*) FROM channels c WHERE c.user_id = u.user_id) AS channel_count,
       (SELECT count(*) FROM channels c JOIN chats USING (channel_id) WHERE c.user_id = u.user_id) AS chat_count,
       (SELECT count(*) FROM channels c JOIN streams USING (channel_id) WHERE c.user_id = u.user_id) AS stream_count,
       (SELECT count(*)
        FROM channels c JOIN streams USING (channel_id) JOIN stream_games USING (stream_id)
        WHERE c.user_id = u.user_id) AS stream_game_count,
       (SELECT count(*) FROM messages m WHERE m.user_id = u.user_id) AS message_count,
       (SELECT count(*) FROM subscriptions s WHERE s.user_id = u.user_id) AS subscription_count,
       (SELECT coalesce(sum(length(message_text)), 0) FROM messages m WHERE m.user_id = u.user_id) AS message_chars,
       (SELECT max("timestamp") FROM messages m WHERE m.user_id = u.user_id) AS last_message_at
FROM users u
