SELECT weather_datetime, temperature_2m, precipitation, snowfall, response_id
FROM $weather_readings
WHERE weather_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY weather_datetime ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
