WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1), b_ticks AS (
  SELECT (SELECT min(start_ts) FROM pt) AS t0,
         (SELECT start_ts FROM pt ORDER BY start_ts DESC LIMIT 1 OFFSET 1) AS t2
), ticks AS (
  SELECT t0 + to_microseconds(k * 3600000000) AS tick_ts
  FROM b_ticks, generate_series(0, CAST(ceil((epoch_us(t2) - epoch_us(t0)) / 3600000000) AS BIGINT) + 1) g(k)
  WHERE t2 IS NOT NULL AND t0 + to_microseconds(k * 3600000000) < t2
), c AS (
  SELECT t.tick_ts, CAST(hour(t.tick_ts) AS INTEGER) AS dhour, count(DISTINCT a.trip_id) AS n_trips
  FROM ticks t LEFT JOIN pt a ON a.start_ts <= t.tick_ts AND a.end_ts > t.tick_ts GROUP BY 1, 2
)
SELECT dhour, avg(n_trips) AS mean_trips FROM c GROUP BY 1
