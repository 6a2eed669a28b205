WITH pt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_ts) AS rn FROM public_trips) WHERE rn = 1), vals AS (SELECT speed_kmh AS v FROM pt WHERE speed_kmh IS NOT NULL), rng AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
b AS (SELECT CAST(k AS INTEGER) AS bin, lo + k * ((hi - lo) / 10) AS blo,
             CASE WHEN k + 1 = 10 THEN hi ELSE lo + (k + 1) * ((hi - lo) / 10) END AS bhi
      FROM rng, range(0, 10) t(k))
SELECT b.bin, b.blo AS lo, b.bhi AS hi,
       count(v.v) AS n
FROM b LEFT JOIN vals v ON v.v >= b.blo AND (v.v < b.bhi OR (b.bin = 10 - 1 AND v.v <= b.bhi))
GROUP BY 1, 2, 3
