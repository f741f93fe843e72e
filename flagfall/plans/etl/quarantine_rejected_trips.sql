SELECT * EXCLUDE (is_clean)
FROM $screened_trips
WHERE NOT is_clean
