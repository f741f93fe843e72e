SELECT post_congestion_pricing, round(avg(trip_distance), 3) AS avg_distance_mi,
       round(avg(trip_minutes), 2) AS avg_duration_min, count(*) AS trips
FROM $flagged_trips
WHERE pickup_is_crz_zone OR dropoff_is_crz_zone
GROUP BY ALL
