WITH monthly AS MATERIALIZED $crz_monthly, baselines AS (
    SELECT pickup_is_crz_zone, avg(trips) AS trips_baseline, avg(revenue) AS revenue_baseline
    FROM monthly
    WHERE pickup_year < 2025
    GROUP BY ALL
)
SELECT *, 100 * trips / trips_baseline AS trips_index, 100 * revenue / nullif(revenue_baseline, 0) AS revenue_index
FROM monthly
JOIN baselines USING (pickup_is_crz_zone)
