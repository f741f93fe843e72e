SELECT pickup_year, pickup_month, year_month, count(*) AS trips,
       100 * count(*) / avg(count(*)) FILTER (pickup_year < 2025) OVER () AS trips_index
FROM $flagged_trips
WHERE crz_overlap_fraction > 0 AND crz_overlap_fraction <= 0.5
GROUP BY pickup_year, pickup_month, year_month
ORDER BY year_month
