SELECT weather_datetime, temperature_2m, precipitation, snowfall
FROM $weather_readings
