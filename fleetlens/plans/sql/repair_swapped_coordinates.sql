SELECT obs_id, vehicle_id, provider_id, ts,
       CASE WHEN lon > 40 THEN lon ELSE lat END AS lat,
       CASE WHEN lon > 40 THEN lat ELSE lon END AS lon,
       lon > 40 AS swapped
FROM observations
