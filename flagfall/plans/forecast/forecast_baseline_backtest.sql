WITH forecasts AS (
    SELECT hr, trips, (lag(trips, 1) OVER zone)::DOUBLE AS last_hour, (lag(trips, 168) OVER zone)::DOUBLE AS last_week,
           (lag(trips, 168) OVER zone + lag(trips, 336) OVER zone
            + lag(trips, 504) OVER zone + lag(trips, 672) OVER zone) / 4 AS four_week_mean
    FROM $zone_hour_grid
    WINDOW zone AS (PARTITION BY pulocationid ORDER BY hr)
), errors AS (
    SELECT date_trunc('month', hr) AS month_start, forecast_name, forecast - trips AS error
    FROM forecasts UNPIVOT (forecast FOR forecast_name IN (last_hour, last_week, four_week_mean))
    WHERE hr >= '2023-02-01'
)
SELECT strftime(month_start, '%Y-%m') AS year_month, forecast_name, count(*) AS zone_hours,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM errors
GROUP BY month_start, forecast_name
