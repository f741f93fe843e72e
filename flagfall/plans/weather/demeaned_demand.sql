SELECT * EXCLUDE (weather_datetime), trips - avg(trips) OVER (PARTITION BY hour_of_day, pickup_is_crz_zone) AS trips_dev
FROM $hourly_demand
JOIN $ingest_weather ON weather_datetime = hr
WHERE pickup_is_crz_zone IS NOT NULL
