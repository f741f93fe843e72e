WITH RECURSIVE rides AS MATERIALIZED (
    SELECT pulocationid, dolocationid, fare_amount, trip_minutes FROM $timed_trips
), chains AS (
    SELECT 1 AS length, pulocationid, count(*) AS trips, avg(fare_amount) AS fares, avg(trip_minutes) AS minutes
    FROM rides
    GROUP BY pulocationid
    UNION ALL
    SELECT (SELECT max(length) + 1 FROM chains), rides.pulocationid, count(*),
           avg(fare_amount + coalesce(fares, 0)), avg(trip_minutes + coalesce(minutes, 0))
    FROM rides
    LEFT JOIN chains ON chains.pulocationid = dolocationid
    WHERE (SELECT max(length) FROM chains) < 8
    GROUP BY rides.pulocationid
)
SELECT pulocationid, trips, fares AS expected_fares, minutes AS expected_minutes,
       60 * fares / nullif(minutes, 0) AS fares_per_hour
FROM chains
WHERE length = 8
