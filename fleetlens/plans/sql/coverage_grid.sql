WITH v AS (SELECT district, unnest(flatten(flatten(polygons))) AS v FROM zones),
box AS (SELECT district, min(v[2]) AS south, max(v[2]) AS north, min(v[1]) AS west, max(v[1]) AS east,
               2 * 500 * 0.0000089 AS c, cos(min(v[2]) * 0.018) AS f FROM v GROUP BY 1),
ni AS (SELECT district, count(*) AS n_i FROM box, range(0, 10000) t(i) WHERE south + i * c < north GROUP BY 1),
nj AS (SELECT district, count(*) AS n_j FROM box, range(0, 10000) t(j) WHERE west + j * c / f < east GROUP BY 1)
SELECT b.district, CAST(l AS INTEGER) AS lattice, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN l = 1 THEN south + i * c ELSE south + c / 2 + i * c END AS lat,
       CASE WHEN l = 1 THEN west + j * c / f ELSE west + c / (2 * f) + j * c / f END AS lon
FROM box b JOIN ni USING (district) JOIN nj USING (district), range(0, n_i) ti(i), range(0, n_j) tj(j), (VALUES (1), (2)) lt(l)
