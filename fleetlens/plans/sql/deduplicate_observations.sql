SELECT arg_min(obs_id, obs_id) AS obs_id, vehicle_id, provider_id, ts,
       arg_min(lat, obs_id) AS lat, arg_min(lon, obs_id) AS lon
FROM observations
GROUP BY provider_id, vehicle_id, ts
