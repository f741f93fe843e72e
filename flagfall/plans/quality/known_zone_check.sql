SELECT pickup_zone_name, expected, if(len(list(DISTINCT is_crz_zone)) = 1, any_value(is_crz_zone), NULL) AS actual,
       actual IS NOT DISTINCT FROM expected AS ok
FROM $known_zones
LEFT JOIN $named_trips USING (pickup_zone_name)
LEFT JOIN $crz_zone_flags USING (pulocationid)
GROUP BY pickup_zone_name, expected
