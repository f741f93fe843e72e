WITH pieces AS MATERIALIZED (
    SELECT hr, greatest(pickup, hr) AS since, least(dropoff, hr + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
               unnest(range(date_trunc('hour', pickup), least(dropoff, TIMESTAMP '2026-06-01'), INTERVAL 1 HOUR)) AS hr
        FROM $clean_trips
        WHERE dropoff > pickup
    )
), levels AS (
    SELECT hr, sum(step) OVER (PARTITION BY hr ORDER BY instant) AS cabs
    FROM (SELECT hr, unnest([since, until]) AS instant, unnest([1, -1]) AS step FROM pieces)
), totals AS (
    SELECT hr, count(*) AS trips, sum(epoch_us(until) - epoch_us(since)) / 3600e6 AS hours FROM pieces GROUP BY hr
)
SELECT hr, coalesce(trips, 0) AS active_trips, coalesce(peak, 0)::BIGINT AS peak_cabs, coalesce(hours, 0) AS mean_cabs
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 HOUR) AS every_hour(hr)
LEFT JOIN totals USING (hr)
LEFT JOIN (SELECT hr, max(cabs) AS peak FROM levels GROUP BY hr) USING (hr)
