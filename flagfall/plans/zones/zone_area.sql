SELECT locationid, count(*) AS record_count, coalesce(any_value(area), 0) AS area_sq_ft
FROM zone_shapes
LEFT JOIN $zone_overlay USING (locationid)
GROUP BY locationid
