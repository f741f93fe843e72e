WITH trips_v1 AS (FROM main.trips_v1 WHERE false), trips_v2 AS (FROM main.trips_v2 WHERE false)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (invalid_zone) AS invalid_zone,
       count(*) FILTER (negative_fare) AS negative_fare,
       count(*) FILTER (negative_distance) AS negative_distance,
       count(*) FILTER (dropoff_before_pickup) AS dropoff_before_pickup,
       count(*) FILTER (bad_timestamp) AS bad_timestamp,
       count(*) FILTER (is_clean) AS kept
FROM $screened_trips
GROUP BY source_file
