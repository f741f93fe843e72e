SELECT pulocationid, dolocationid, post_congestion_pricing, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance_mi, median(trip_minutes) AS median_minutes
FROM $timed_trips
GROUP BY ALL
