WITH r AS (
  SELECT *, CASE WHEN lon > 40 THEN lon ELSE lat END AS flat, CASE WHEN lon > 40 THEN lat ELSE lon END AS flon,
         row_number() OVER (PARTITION BY provider_id, vehicle_id, ts ORDER BY obs_id) AS rn
  FROM observations
)
SELECT provider_id, CAST(ts AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE lon > 40) AS n_swapped,
       count(*) FILTER (WHERE NOT (flat BETWEEN 52.3 AND 52.7 AND flon BETWEEN 13.0 AND 13.8)) AS n_outside,
       count(*) FILTER (WHERE rn > 1) AS n_repeated,
       count(DISTINCT vehicle_id) AS n_vehicles
FROM r GROUP BY 1, 2
