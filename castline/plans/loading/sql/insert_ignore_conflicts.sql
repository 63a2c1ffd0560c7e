SELECT stream_id, game_id, started_at, ended_at, row_no
FROM load_rows
ANTI JOIN stream_games USING (stream_id, game_id)
WHERE table_name = 'stream_games' AND stream_id IS NOT NULL AND game_id IS NOT NULL AND started_at IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY stream_id, game_id)
