-- Every raw trip with one flag per cleaning rule, and whether it passes them all.
SELECT *,
       pulocationid < 1 OR pulocationid > 263 OR dolocationid < 1 OR dolocationid > 263 AS invalid_zone,
       fare_amount < 0 AS negative_fare,
       trip_distance < 0 AS negative_distance,
       tpep_dropoff_datetime < tpep_pickup_datetime AS dropoff_before_pickup,
       tpep_pickup_datetime < '2023-01-01' OR tpep_pickup_datetime >= '2026-06-01' AS bad_timestamp,
       (invalid_zone OR negative_fare OR negative_distance OR dropoff_before_pickup OR bad_timestamp) IS FALSE
           AS is_clean
FROM $raw_trips
