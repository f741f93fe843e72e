SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       total_amount, post_congestion_pricing, pickup_is_crz_zone, dropoff_is_crz_zone
FROM $flagged_trips
WHERE pickup_is_crz_zone OR dropoff_is_crz_zone
