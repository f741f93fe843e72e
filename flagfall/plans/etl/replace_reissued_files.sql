WITH current_editions AS (
    FROM (SELECT *, 1 AS edition FROM $raw_trips UNION ALL BY NAME FROM trips_reissued)
    QUALIFY edition = max(edition) OVER (PARTITION BY source_file)
)
SELECT source_file, year(tpep_pickup_datetime)::INT AS pickup_year, month(tpep_pickup_datetime)::INT AS pickup_month,
       edition, count(*) AS trips, round(sum(total_amount), 2) AS revenue
FROM current_editions
WHERE pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263 AND fare_amount >= 0 AND trip_distance >= 0
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND tpep_pickup_datetime >= '2023-01-01' AND tpep_pickup_datetime < '2026-06-01'
GROUP BY ALL
