SELECT pulocationid, crz_overlap_fraction, borough, zone_name
FROM $crz_zone_flags
LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE crz_overlap_fraction > 0 AND crz_overlap_fraction <= 0.5
