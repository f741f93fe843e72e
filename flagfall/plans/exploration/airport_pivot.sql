SELECT year_month,
       max(trips) FILTER (pickup_zone_name = 'JFK Airport') AS jfk_airport,
       max(trips) FILTER (pickup_zone_name = 'LaGuardia Airport') AS laguardia_airport,
       max(trips) FILTER (pickup_zone_name = 'Newark Airport') AS newark_airport
FROM $airport_trend
GROUP BY ALL
ORDER BY year_month
