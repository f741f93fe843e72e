SELECT pickup_year, pickup_month, year_month, pickup_zone_name, count(*) AS trips
FROM $named_trips
WHERE pickup_zone_name IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY ALL
ORDER BY year_month, pickup_zone_name
