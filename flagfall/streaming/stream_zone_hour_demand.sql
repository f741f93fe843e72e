WITH trips_v1 AS (FROM main.trips_v1 WHERE false), trips_v2 AS (FROM main.trips_v2 WHERE false)
SELECT pulocationid, hr, count(*) AS trips, sum(fare_amount) AS fare_total
FROM $timed_trips
GROUP BY ALL
