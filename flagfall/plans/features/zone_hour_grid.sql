-- Every zone in every hour of the window, with its pickups and their fares.
WITH grid AS (
    SELECT pulocationid, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 HOUR)) AS hr
    FROM range(1, 264) AS zones(pulocationid)
), occupied AS (
    SELECT pulocationid, hr, count(*) AS trips, sum(fare_amount) AS fares FROM $timed_trips GROUP BY ALL
)
SELECT pulocationid, hr, coalesce(trips, 0) AS trips, coalesce(fares, 0) AS fares
FROM grid
LEFT JOIN occupied USING (pulocationid, hr)
