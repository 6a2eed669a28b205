WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1), ep AS (
  SELECT trip_id, 'start' AS endpoint, start_lat AS lat, start_lon AS lon FROM pt
  UNION ALL SELECT trip_id, 'end', end_lat, end_lon FROM pt
), d AS (
  SELECT ep.trip_id, ep.endpoint, n.node_id, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(n.lat) - radians(ep.lat)) / 2), 2) + cos(radians(ep.lat)) * cos(radians(n.lat)) * pow(sin((radians(n.lon) - radians(ep.lon)) / 2), 2)))) AS snap_m
  FROM ep, road_nodes n
)
SELECT trip_id, endpoint, arg_min(node_id, (snap_m, node_id)) AS node_id, min(snap_m) AS snap_m FROM d GROUP BY 1, 2
