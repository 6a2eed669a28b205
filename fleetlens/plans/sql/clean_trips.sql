WITH seg AS (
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
), rr AS (
  SELECT request_id, profile, requested_at,
         try_cast(split_part(split_part(coordinates, ';', 1), ',', 2) AS DOUBLE) AS start_lat,
         try_cast(split_part(split_part(coordinates, ';', 1), ',', 1) AS DOUBLE) AS start_lon,
         try_cast(split_part(split_part(coordinates, ';', 2), ',', 2) AS DOUBLE) AS end_lat,
         try_cast(split_part(split_part(coordinates, ';', 2), ',', 1) AS DOUBLE) AS end_lon,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS code,
         CASE WHEN json_valid(body) AND json_array_length(body, '$.routes') > 0
              THEN CAST(json_extract(body, '$.routes[0].distance') AS DOUBLE) END AS distance_m,
         CASE WHEN json_valid(body) AND json_array_length(body, '$.routes') > 0
              THEN CAST(json_extract(body, '$.routes[0].duration') AS DOUBLE) END AS route_s,
         CASE WHEN json_valid(body) AND json_array_length(body, '$.routes') > 0
              THEN CAST(json_extract(body, '$.routes[0].geometry.coordinates') AS DOUBLE[][]) END AS geometry,
         CASE WHEN json_valid(body) AND json_array_length(body, '$.routes') > 0
              THEN json_extract_string(body, '$.waypoints[*].name') END AS waypoint_names
  FROM route_responses
), best AS (
  SELECT start_lat, start_lon, end_lat, end_lon,
         arg_max(distance_m, (requested_at, request_id)) AS r_distance_m,
         arg_max(route_s, (requested_at, request_id)) AS r_route_s,
         arg_max(geometry, (requested_at, request_id)) AS r_geometry
  FROM rr WHERE profile = 'bike' AND distance_m IS NOT NULL
  GROUP BY 1, 2, 3, 4
), routed AS (
  SELECT s.*,
    CASE WHEN s.mode = 'trip' THEN coalesce(b.r_distance_m,
      2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin(radians(s.end_lat - s.start_lat) / 2), 2)
        + cos(radians(s.start_lat)) * cos(radians(s.end_lat)) * pow(sin(radians(s.end_lon - s.start_lon) / 2), 2)))))
    END AS distance_m,
    CASE WHEN s.mode = 'trip' THEN b.r_route_s END AS route_s,
    CASE WHEN s.mode = 'trip' THEN b.r_geometry END AS geometry,
    CASE WHEN s.mode = 'trip' THEN CASE WHEN b.r_distance_m IS NOT NULL THEN 'route' ELSE 'great_circle' END END AS distance_source
  FROM seg s LEFT JOIN best b
    ON s.mode = 'trip' AND s.start_lat = b.start_lat AND s.start_lon = b.start_lon
   AND s.end_lat = b.end_lat AND s.end_lon = b.end_lon
), m AS (
  SELECT * EXCLUDE (geometry),
         (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s
  FROM routed
), s AS (
  SELECT *, CASE WHEN distance_m IS NULL OR duration_s = 0 THEN NULL
                 ELSE (distance_m / 1000.0) / (duration_s / 3600.0) END AS speed_kmh
  FROM m
), kept AS (
  SELECT * FROM s
  WHERE mode = 'trip'
    AND start_lat BETWEEN 52.3 AND 52.7 AND end_lat BETWEEN 52.3 AND 52.7
    AND start_lon BETWEEN 13.0 AND 13.8 AND end_lon BETWEEN 13.0 AND 13.8
    AND duration_s <= 86400 AND start_ts >= TIMESTAMP '2019-04-01 00:00:00'
    AND distance_m > 200 AND speed_kmh < 30 AND hour(start_ts) <> 4
), clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, vehicle_id ORDER BY start_ts DESC, obs_id DESC) AS rn
    FROM kept) WHERE rn > 1
)
SELECT * FROM clean
