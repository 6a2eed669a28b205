WITH n AS (
  SELECT *,
    lag(lat)  OVER w AS plat, lag(lon)  OVER w AS plon,
    lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon,
    lag(obs_id) OVER w AS pid, lead(obs_id) OVER w AS nid
  FROM observations
  WINDOW w AS (PARTITION BY provider_id, vehicle_id ORDER BY ts, obs_id)
), kept AS (
  SELECT obs_id, vehicle_id, provider_id, ts,
         CASE WHEN lon > 40 THEN lon ELSE lat END AS lat,
         CASE WHEN lon > 40 THEN lat ELSE lon END AS lon
  FROM n
  WHERE pid IS NULL OR nid IS NULL OR plat <> lat OR plon <> lon OR nlat <> lat OR nlon <> lon
), p AS (
  SELECT obs_id, vehicle_id, provider_id, ts AS start_ts,
         lead(ts) OVER w AS end_ts, lat AS start_lat, lon AS start_lon,
         lead(lat) OVER w AS end_lat, lead(lon) OVER w AS end_lon,
         lead(obs_id) OVER w AS next_id
  FROM kept
  WINDOW w AS (PARTITION BY provider_id, vehicle_id ORDER BY ts, obs_id)
)
SELECT obs_id, vehicle_id, provider_id, start_ts, end_ts, start_lat, start_lon, end_lat, end_lon,
       CASE WHEN round_even(start_lat * 1000, 0) <> round_even(end_lat * 1000, 0)
              OR round_even(start_lon * 10000, 0) <> round_even(end_lon * 10000, 0)
            THEN 'trip' ELSE 'accessible' END AS mode
FROM p WHERE next_id IS NOT NULL
