WITH p AS (
  SELECT payload_id, fetched_at, body FROM payloads
  WHERE feed = 'station_information' AND body IS NOT NULL AND json_valid(body)
), items AS (
  SELECT payload_id, fetched_at AS listed_at,
         unnest(json_extract(body, '$.data.stations[*]')) AS it,
         generate_subscripts(json_extract(body, '$.data.stations[*]'), 1) AS pos
  FROM p
), l AS (
  SELECT payload_id, listed_at, pos,
         TRY_CAST(trim(json_extract_string(it, '$.station_id')) AS BIGINT) AS station_id,
         CAST(json_extract(it, '$.lat') AS DOUBLE) AS lat, CAST(json_extract(it, '$.lon') AS DOUBLE) AS lon,
         json_extract_string(it, '$.name') AS name, json_extract_string(it, '$.short_name') AS short_name,
         TRY_CAST(trim(json_extract_string(it, '$.capacity')) AS INTEGER) AS capacity
  FROM items
), agg AS (
  SELECT station_id, min(listed_at) AS first_l, max(listed_at) AS last_l,
         arg_min(lat, (listed_at, payload_id, pos)) AS lat, arg_min(lon, (listed_at, payload_id, pos)) AS lon,
         arg_min(name, (listed_at, payload_id, pos)) AS name, arg_min(short_name, (listed_at, payload_id, pos)) AS short_name,
         arg_min(capacity, (listed_at, payload_id, pos)) AS capacity
  FROM l WHERE station_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.station_id, a.station_id) AS station_id,
       CASE WHEN s.station_id IS NOT NULL THEN s.lat ELSE a.lat END AS lat,
       CASE WHEN s.station_id IS NOT NULL THEN s.lon ELSE a.lon END AS lon,
       CASE WHEN s.station_id IS NOT NULL THEN s.first_listed ELSE a.first_l END AS first_listed,
       CASE WHEN s.station_id IS NOT NULL THEN greatest(s.last_listed, coalesce(a.last_l, s.last_listed)) ELSE a.last_l END AS last_listed,
       CASE WHEN s.station_id IS NOT NULL THEN s.name ELSE a.name END AS name,
       CASE WHEN s.station_id IS NOT NULL THEN s.short_name ELSE a.short_name END AS short_name,
       CASE WHEN s.station_id IS NOT NULL THEN s.capacity ELSE a.capacity END AS capacity
FROM stations s FULL OUTER JOIN agg a ON s.station_id = a.station_id
