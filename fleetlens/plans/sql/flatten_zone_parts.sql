SELECT zone_id, CAST(generate_subscripts(polygons, 1) - 1 AS INTEGER) AS part_no, zone_name, district, unnest(polygons) AS rings FROM zones
