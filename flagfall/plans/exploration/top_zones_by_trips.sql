SELECT pickup_zone_name, pickup_borough, count(*) AS trips
FROM $named_trips
GROUP BY ALL
ORDER BY trips DESC, pickup_zone_name NULLS LAST, pickup_borough NULLS LAST
LIMIT 10
