SELECT pulocationid, pickup_is_crz_zone, count(*) AS trips,
       count(*) FILTER (cbd_congestion_fee > 0 AND NOT isnan(cbd_congestion_fee)) AS charged_trips,
       100 * charged_trips / trips AS charged_percent, pickup_is_crz_zone = (2 * charged_trips > trips) AS agrees
FROM $flagged_trips
WHERE post_congestion_pricing AND NOT dropoff_is_crz_zone
GROUP BY pulocationid, pickup_is_crz_zone
