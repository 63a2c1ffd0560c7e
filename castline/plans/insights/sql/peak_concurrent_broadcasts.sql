WITH periods AS (
    SELECT start_datetime AS opens, coalesce(end_datetime, start_datetime + INTERVAL 8 HOURS) AS closes
    FROM streams
    WHERE opens < closes
),
days AS (SELECT *, unnest(range(date_trunc('day', opens)::TIMESTAMP, closes, INTERVAL 1 DAY)) AS midnight FROM periods),
instants AS (SELECT midnight, greatest(opens, midnight) AS instant FROM days),
levels AS (
    SELECT *, (SELECT count(*) FROM days WHERE midnight = i.midnight AND opens <= instant AND instant < closes) AS live
    FROM instants AS i
)
SELECT midnight::DATE AS activity_date, count(*) AS live_streams, max(live) AS peak_streams,
       first(instant ORDER BY live DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
