SELECT pickup_year, pickup_month, year_month, count(*) AS trips
FROM $timed_trips
GROUP BY ALL
ORDER BY year_month
