-- Every zone that has a flag, in every whole week of the window. The toll starts with week 105.
WITH grid AS (
    SELECT pulocationid, is_crz_zone AS treated, unnest(range(178)) AS week
    FROM $crz_zone_flags
    WHERE pulocationid BETWEEN 1 AND 263
)
SELECT pulocationid, treated, week, ln(1 + count(hr)) AS trips, ln(1 + coalesce(sum(fare_amount), 0)) AS fares
FROM grid
LEFT JOIN (SELECT *, (pickup_date - DATE '2023-01-01') // 7 AS week FROM $timed_trips) USING (pulocationid, week)
GROUP BY ALL
