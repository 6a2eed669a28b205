WITH c AS (SELECT obs_id, count(*) AS n FROM observations GROUP BY obs_id)
SELECT o.obs_id,
       CASE WHEN o.obs_id IS NULL OR o.vehicle_id IS NULL OR o.provider_id IS NULL OR o.ts IS NULL
                 OR o.lat IS NULL OR o.lon IS NULL THEN 'null_column'
            WHEN o.provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL) THEN 'unknown_provider'
            WHEN c.n > 1 THEN 'duplicate_id' END AS reason
FROM observations o LEFT JOIN c ON o.obs_id IS NOT DISTINCT FROM c.obs_id
WHERE o.obs_id IS NULL OR o.vehicle_id IS NULL OR o.provider_id IS NULL OR o.ts IS NULL
   OR o.lat IS NULL OR o.lon IS NULL
   OR o.provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
   OR c.n > 1
