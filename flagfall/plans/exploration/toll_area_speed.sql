SELECT pickup_is_crz_zone AS in_toll_area, pickup_hour, count(*) AS trips,
       sum(trip_distance) FILTER (NOT post_congestion_pricing)
           / sum(trip_minutes / 60) FILTER (NOT post_congestion_pricing) AS mph_before,
       sum(trip_distance) FILTER (post_congestion_pricing)
           / sum(trip_minutes / 60) FILTER (post_congestion_pricing) AS mph_after,
       exp(avg(ln(1 + 60 * trip_distance / trip_minutes)) FILTER (NOT post_congestion_pricing)) - 1
           AS typical_mph_before,
       exp(avg(ln(1 + 60 * trip_distance / trip_minutes)) FILTER (post_congestion_pricing)) - 1 AS typical_mph_after,
       100 * (typical_mph_after / nullif(typical_mph_before, 0) - 1) AS change_percent
FROM $flagged_trips
WHERE pickup_is_crz_zone = dropoff_is_crz_zone AND trip_minutes > 0
GROUP BY pickup_is_crz_zone, pickup_hour
