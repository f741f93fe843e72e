SELECT pickup_zone_name, pickup_borough, round(sum(total_amount), 2) AS revenue
FROM $named_trips
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, pickup_zone_name NULLS LAST, pickup_borough NULLS LAST
LIMIT 10
