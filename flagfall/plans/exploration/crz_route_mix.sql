WITH measured AS MATERIALIZED (
    SELECT pulocationid, dolocationid, post_congestion_pricing AS tolled,
           unnest(['distance', 'minutes', 'fare']) AS outcome, unnest([trip_distance, trip_minutes, fare_amount]) AS x
    FROM $flagged_trips
    WHERE pickup_is_crz_zone OR dropoff_is_crz_zone
), periods AS (
    SELECT outcome, nullif(count(*) FILTER (NOT tolled), 0) AS n0, nullif(count(*) FILTER (tolled), 0) AS n1,
           avg(x) FILTER (NOT tolled) AS mean_before, avg(x) FILTER (tolled) AS mean_after
    FROM measured
    GROUP BY outcome
), routes AS (
    SELECT outcome, mean_before, mean_after,
           count(*) FILTER (NOT tolled) / n0 AS s0, count(*) FILTER (tolled) / n1 AS s1,
           coalesce(avg(x) FILTER (NOT tolled), avg(x)) AS m0, coalesce(avg(x) FILTER (tolled), avg(x)) AS m1
    FROM measured JOIN periods USING (outcome)
    GROUP BY outcome, mean_before, mean_after, n0, n1, pulocationid, dolocationid
)
SELECT outcome, mean_before, mean_after,
       sum((s1 - s0) * (m0 + m1) / 2) AS mix_change, sum((m1 - m0) * (s0 + s1) / 2) AS within_change
FROM (VALUES ('distance'), ('minutes'), ('fare')) AS outcomes(outcome)
LEFT JOIN routes USING (outcome)
GROUP BY ALL
