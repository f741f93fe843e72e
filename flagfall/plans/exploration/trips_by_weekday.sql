SELECT pickup_weekday, count(*) AS trips, strftime(pickup_date, '%a') AS weekday_name
FROM $timed_trips
GROUP BY ALL
ORDER BY pickup_weekday
