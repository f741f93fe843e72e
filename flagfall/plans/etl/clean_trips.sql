SELECT * EXCLUDE (
    source_file, invalid_zone, negative_fare, negative_distance, dropoff_before_pickup, bad_timestamp, is_clean
)
FROM $screened_trips
WHERE is_clean
