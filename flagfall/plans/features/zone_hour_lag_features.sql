WITH occupied AS MATERIALIZED (
    SELECT pulocationid, hr, count(*) AS trips, sum(fare_amount) AS fares FROM $timed_trips GROUP BY ALL
), pairs AS (
    SELECT own.pulocationid, own.hr, own.trips, date_diff('hour', TIMESTAMP '2023-01-01', own.hr) AS elapsed,
           date_diff('hour', earlier.hr, own.hr) AS age, earlier.trips AS earlier_trips, earlier.fares
    FROM occupied AS own
    LEFT JOIN occupied AS earlier
        ON earlier.pulocationid = own.pulocationid AND earlier.hr < own.hr AND earlier.hr >= own.hr - INTERVAL 168 HOUR
)
SELECT pulocationid, hr, trips,
       sum(if(age = 1, earlier_trips, 0)) FILTER (elapsed >= 1)::BIGINT AS lag_1h,
       sum(if(age = 24, earlier_trips, 0)) FILTER (elapsed >= 24)::BIGINT AS lag_24h,
       sum(if(age = 168, earlier_trips, 0)) FILTER (elapsed >= 168)::BIGINT AS lag_168h,
       sum(if(age <= 24, earlier_trips, 0)) FILTER (elapsed >= 24) / 24 AS mean_24h,
       sum(if(age <= 168, earlier_trips, 0)) FILTER (elapsed >= 168) / 168 AS mean_168h,
       sum(fares) FILTER (elapsed >= 168) / sum(earlier_trips) AS avg_fare_168h
FROM pairs
GROUP BY ALL
