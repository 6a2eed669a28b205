WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1), stm AS (
  SELECT pt.trip_id, pt.start_ts, s.stop_id FROM pt, stops s
  WHERE pow((6378137.0 * radians(pt.start_lon)) - (6378137.0 * radians(s.lon)), 2) + pow((6378137.0 * (atanh(sin(radians(pt.start_lat))) - 0.0818191908426 * atanh(0.0818191908426 * sin(radians(pt.start_lat))))) - (6378137.0 * (atanh(sin(radians(s.lat))) - 0.0818191908426 * atanh(0.0818191908426 * sin(radians(s.lat))))), 2) <= 10000.0
)
SELECT stop_id, CAST(hour(start_ts) AS INTEGER) AS dhour, count(*) AS n_starts FROM stm GROUP BY 1, 2
