WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1)
SELECT trip_id, 'start' AS endpoint, start_ts AS ts, start_lat AS lat, start_lon AS lon FROM pt
UNION ALL SELECT trip_id, 'end', end_ts, end_lat, end_lon FROM pt
