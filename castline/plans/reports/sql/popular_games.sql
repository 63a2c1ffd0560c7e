SELECT g.game_name, count(*) AS stream_count
FROM games AS g
JOIN stream_games USING (game_id)
GROUP BY ALL
ORDER BY stream_count DESC, g.game_name
