WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1), parts AS (SELECT zone_id, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS part_no FROM zones
), zrings AS (SELECT zone_id, part_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM parts
), verts AS (SELECT zone_id, part_no, ring_no, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM zrings
), edges AS (
  SELECT a.zone_id, a.part_no, a.ring_no, a.v[1] AS x1, a.v[2] AS y1, b.v[1] AS x2, b.v[2] AS y2
  FROM verts a JOIN verts b ON a.zone_id = b.zone_id AND a.part_no = b.part_no AND a.ring_no = b.ring_no AND b.vi = a.vi + 1
), pts AS (SELECT DISTINCT start_lat AS py, start_lon AS px FROM pt
), rs AS (
  SELECT p.py, p.px, e.zone_id, e.part_no, e.ring_no,
    sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py)) AND p.px < e.x1 + (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    bool_or((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0
            AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS edge
  FROM pts p, edges e GROUP BY ALL
), pm AS (
  SELECT py, px, zone_id, part_no FROM rs GROUP BY ALL
  HAVING bool_or(ring_no = 1 AND (inside OR edge)) AND NOT bool_or(ring_no > 1 AND inside AND NOT edge)
), zm AS (SELECT DISTINCT py AS lat, px AS lon, zone_id FROM pm), sm AS (SELECT pt.*, zm.zone_id FROM pt JOIN zm ON pt.start_lat = zm.lat AND pt.start_lon = zm.lon)
SELECT z.district, count(*) AS n_starts FROM sm JOIN zones z ON sm.zone_id = z.zone_id GROUP BY 1 ORDER BY 2, 1
