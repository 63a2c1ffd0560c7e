WITH airtime AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start,
           coalesce(genre, 'Unknown') AS genre, game_id, game_name,
           sum((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)::BIGINT AS airtime_seconds,
           count(*) AS stream_count
    FROM stream_games
    JOIN games USING (game_id)
    WHERE ended_at > started_at
    GROUP BY ALL
)
SELECT month_start, genre,
       (row_number() OVER (PARTITION BY month_start, genre ORDER BY airtime_seconds DESC, game_id))::INT AS place,
       game_id, game_name, airtime_seconds, stream_count
FROM airtime
QUALIFY place <= 3
