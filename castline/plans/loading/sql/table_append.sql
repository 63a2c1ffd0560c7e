SELECT * FROM streams
UNION ALL
SELECT (SELECT coalesce(max(stream_id), 0) FROM streams) + row_number() OVER (ORDER BY row_no),
       channel_id,
       if(length(rtrim(stream_title, ' ')) <= 255, left(stream_title, 255), stream_title),
       start_datetime,
       end_datetime,
       if(length(rtrim(status, ' ')) <= 20, left(status, 20), status),
       if(viewers IS NULL AND list_contains(omitted, 'viewers'), 0, viewers)
FROM load_rows
WHERE table_name = 'streams'
