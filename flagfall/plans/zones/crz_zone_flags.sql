SELECT locationid AS pulocationid, if(share < 1e-9, 0, share) AS crz_overlap_fraction,
       coalesce(share > 0.5, false) AS is_crz_zone
FROM (SELECT DISTINCT locationid FROM zone_shapes)
LEFT JOIN (SELECT locationid, round(toll_area / nullif(area, 0), 12) AS share FROM $zone_overlay) USING (locationid)
