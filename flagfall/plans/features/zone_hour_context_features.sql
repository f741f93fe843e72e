SELECT pulocationid, hr, count(*) AS trips, avg(fare_amount) AS avg_fare, pickup_hour AS hour_of_day, pickup_weekday,
       post_congestion_pricing, holiday_date IS NOT NULL AS is_holiday, pickup_borough, crz_overlap_fraction,
       temperature_2m, precipitation, snowfall
FROM $named_trips
LEFT JOIN $crz_zone_flags USING (pulocationid)
LEFT JOIN $upsert_weather ON weather_datetime = hr
LEFT JOIN (SELECT DISTINCT holiday_date FROM holiday_calendar) ON holiday_date = pickup_date
GROUP BY ALL
