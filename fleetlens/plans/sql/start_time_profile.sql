WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1)
SELECT 'dhour' AS unit, CAST(hour(start_ts) AS INTEGER) AS value, count(*) AS n_trips FROM pt GROUP BY 2
UNION ALL SELECT 'dweek', CAST(isodow(start_ts) - 1 AS INTEGER), count(*) FROM pt GROUP BY 2
UNION ALL SELECT 'whour', CAST(hour(start_ts) + 24 * (isodow(start_ts) - 1) AS INTEGER), count(*) FROM pt GROUP BY 2
UNION ALL SELECT 'calweek', CAST(weekofyear(start_ts) AS INTEGER), count(*) FROM pt GROUP BY 2
UNION ALL SELECT 'yday', CAST(dayofyear(start_ts) AS INTEGER), count(*) FROM pt GROUP BY 2
