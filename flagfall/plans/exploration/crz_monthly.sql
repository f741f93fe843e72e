SELECT pickup_year, pickup_month, year_month, pickup_is_crz_zone,
       count(*) AS trips, round(sum(total_amount), 2) AS revenue
FROM $flagged_trips
GROUP BY ALL
ORDER BY year_month, pickup_is_crz_zone NULLS FIRST
