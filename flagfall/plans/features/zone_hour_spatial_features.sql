WITH pickups AS MATERIALIZED (
    SELECT pulocationid, hr, count(*) AS trips FROM $timed_trips GROUP BY ALL
), dropoffs AS (
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime) AS hr, count(*) AS trips
    FROM $clean_trips
    GROUP BY ALL
)
SELECT own.pulocationid, own.hr, own.trips, count(neighbor_id) AS neighbor_count,
       coalesce(sum(nearby.trips), 0)::BIGINT AS neighbor_trips_1h, coalesce(max(nearby.trips), 0) AS neighbor_peak_1h,
       coalesce(max(dropoffs.trips), 0) AS dropoffs_1h
FROM pickups AS own
LEFT JOIN $zone_adjacency ON locationid = own.pulocationid
LEFT JOIN pickups AS nearby ON nearby.pulocationid = neighbor_id AND nearby.hr = own.hr - INTERVAL 1 HOUR
LEFT JOIN dropoffs ON dolocationid = own.pulocationid AND dropoffs.hr = own.hr - INTERVAL 1 HOUR
GROUP BY ALL
