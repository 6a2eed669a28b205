WITH d AS (
  SELECT obs_id, vehicle_id, provider_id, ts,
         CASE WHEN lat < 15 THEN lon ELSE lat END AS lat,
         CASE WHEN lat < 15 THEN lat ELSE lon END AS lon
  FROM observations
  WHERE ts > TIMESTAMP '2026-06-06 00:00:00' AND ts < TIMESTAMP '2026-06-07 00:00:00'
), p AS (
  SELECT obs_id, provider_id, ts AS start_ts, lead(ts) OVER w AS end_ts,
         lat AS start_lat, lon AS start_lon, lead(lat) OVER w AS end_lat, lead(lon) OVER w AS end_lon,
         lead(obs_id) OVER w AS next_id
  FROM d WINDOW w AS (PARTITION BY provider_id, vehicle_id ORDER BY ts, obs_id)
)
SELECT obs_id, provider_id, start_ts, end_ts, start_lat, start_lon, end_lat, end_lon,
       CASE WHEN start_lat <> end_lat OR start_lon <> end_lon THEN 'trip' ELSE 'accessible' END AS mode,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s
FROM p
WHERE next_id IS NOT NULL
  AND start_lat BETWEEN 52.3 AND 52.7 AND end_lat BETWEEN 52.3 AND 52.7
  AND start_lon BETWEEN 13.0 AND 13.7 AND end_lon BETWEEN 13.0 AND 13.7
