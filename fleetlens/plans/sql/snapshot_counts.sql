SELECT ts, provider_id, count(*) AS n_rows FROM observations GROUP BY ts, provider_id ORDER BY ts DESC, provider_id
