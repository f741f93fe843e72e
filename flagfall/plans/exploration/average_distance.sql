SELECT grouping(pickup_borough) = 1 AS is_overall, pickup_borough, round(avg(trip_distance), 2) AS avg_trip_distance_mi
FROM $named_trips
GROUP BY ROLLUP (pickup_borough)
ORDER BY is_overall DESC, avg_trip_distance_mi DESC, pickup_borough NULLS LAST
