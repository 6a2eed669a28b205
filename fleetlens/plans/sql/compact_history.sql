WITH n AS (
  SELECT *,
    lag(lat)  OVER w AS plat, lag(lon)  OVER w AS plon,
    lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon,
    lag(obs_id) OVER w AS pid, lead(obs_id) OVER w AS nid
  FROM observations
  WINDOW w AS (PARTITION BY provider_id, vehicle_id ORDER BY ts, obs_id)
)
SELECT obs_id, vehicle_id, provider_id, ts, lat, lon FROM n
WHERE pid IS NULL OR nid IS NULL OR plat <> lat OR plon <> lon OR nlat <> lat OR nlon <> lon
