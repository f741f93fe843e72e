SELECT count(*) AS row_count, count(DISTINCT weather_datetime) AS distinct_hours,
       min(weather_datetime) AS first_hour, max(weather_datetime) AS last_hour,
       count(*) - count(weather_datetime) AS null_datetime, count(*) - count(temperature_2m) AS null_temperature,
       count(*) - count(precipitation) AS null_precipitation, count(*) - count(snowfall) AS null_snowfall
FROM $ingest_weather
