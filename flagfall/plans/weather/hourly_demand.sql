SELECT hr, pickup_hour AS hour_of_day, pickup_is_crz_zone, count(*) AS trips
FROM $flagged_trips
GROUP BY ALL
