WITH lacking AS (
    SELECT *, lag(hr) OVER (PARTITION BY year(hr) ORDER BY hr) IS DISTINCT FROM hr - INTERVAL 1 HOUR AS starts_run
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 HOUR) AS hours(hr)
    LEFT JOIN $upsert_weather ON weather_datetime = hr
    WHERE temperature_2m + precipitation + snowfall IS NULL
)
SELECT min(hr) AS first_hour, max(hr) AS last_hour, count(*) AS hour_count,
       count(*) - count(temperature_2m) AS without_temperature_2m,
       count(*) - count(precipitation) AS without_precipitation,
       count(*) - count(snowfall) AS without_snowfall
FROM (SELECT *, count(*) FILTER (starts_run) OVER (ORDER BY hr) AS run FROM lacking)
GROUP BY run
