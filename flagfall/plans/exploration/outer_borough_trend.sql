SELECT pickup_year, pickup_month, year_month, pickup_borough, count(*) AS trips
FROM $named_trips
WHERE pickup_borough != 'Manhattan'
GROUP BY ALL
ORDER BY year_month, pickup_borough
