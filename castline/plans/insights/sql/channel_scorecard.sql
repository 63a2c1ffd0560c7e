WITH chat AS (SELECT channel_id, user_id FROM messages JOIN chats USING (chat_id)),
plays AS (SELECT channel_id, game_id, count(*) AS times FROM stream_games JOIN streams USING (stream_id) GROUP BY ALL)
SELECT channel_id,
       channel_name,
       (SELECT username FROM users WHERE user_id = c.user_id) AS owner,
       (SELECT count(DISTINCT user_id) FROM subscriptions WHERE channel_id = c.channel_id) AS subscribers,
       (SELECT count(DISTINCT user_id) FROM subscriptions
        WHERE channel_id = c.channel_id AND subscription_status = 'Active' AND subscription_level = 'Subscriber'
       ) AS paying_subscribers,
       (SELECT count(*) FROM streams WHERE channel_id = c.channel_id) AS stream_count,
       (SELECT coalesce(sum(viewers), 0)::BIGINT FROM streams WHERE channel_id = c.channel_id) AS total_viewers,
       (SELECT count(*) FROM chat WHERE channel_id = c.channel_id) AS message_count,
       (SELECT count(DISTINCT user_id) FROM chat WHERE channel_id = c.channel_id) AS chatters,
       (SELECT first(game_id ORDER BY times DESC, game_id) FROM plays WHERE channel_id = c.channel_id) AS top_game_id
FROM channels AS c
