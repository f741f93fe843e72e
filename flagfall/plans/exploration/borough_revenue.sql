SELECT pickup_borough, round(sum(total_amount), 2) AS revenue, count(*) AS trips
FROM $named_trips
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, pickup_borough NULLS LAST
