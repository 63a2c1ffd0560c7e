SELECT stream_id, channel_id, 'ends_before_start' AS finding FROM streams WHERE end_datetime < start_datetime
UNION
SELECT stream_id, channel_id, 'active_but_ended' FROM streams WHERE status = 'Active' AND end_datetime IS NOT NULL
UNION
SELECT stream_id, channel_id, 'completed_without_end' FROM streams WHERE status = 'Completed' AND end_datetime IS NULL
UNION
SELECT a.stream_id, channel_id, 'overlap'
FROM streams AS a
JOIN streams AS b USING (channel_id)
WHERE a.stream_id <> b.stream_id
  AND a.start_datetime < a.end_datetime AND b.start_datetime < b.end_datetime
  AND a.start_datetime < b.end_datetime AND b.start_datetime < a.end_datetime
UNION
SELECT stream_id, channel_id, 'game_outside'
FROM streams
JOIN stream_games USING (stream_id)
WHERE started_at < start_datetime OR started_at > end_datetime
