SELECT post_congestion_pricing, count(*) AS trips
FROM $timed_trips
GROUP BY ALL
