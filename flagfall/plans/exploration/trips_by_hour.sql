SELECT pickup_hour, count(*) AS trips
FROM $timed_trips
GROUP BY ALL
ORDER BY pickup_hour
