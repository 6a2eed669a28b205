WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1), vals AS (SELECT distance_m AS v FROM pt WHERE distance_m IS NOT NULL), rng AS (SELECT CAST(0 AS DOUBLE) AS lo, CAST(5000 AS DOUBLE) AS hi),
b AS (SELECT CAST(k AS INTEGER) AS bin, lo + k * ((hi - lo) / 100) AS blo,
             CASE WHEN k + 1 = 100 THEN hi ELSE lo + (k + 1) * ((hi - lo) / 100) END AS bhi
      FROM rng, range(0, 100) t(k))
SELECT b.bin, b.blo AS lo, b.bhi AS hi,
       count(v.v) AS n
FROM b LEFT JOIN vals v ON v.v >= b.blo AND (v.v < b.bhi OR (b.bin = 100 - 1 AND v.v <= b.bhi))
GROUP BY 1, 2, 3
