SELECT pickup_year, pickup_month, count(hr) AS row_count, count(hr) = 0 AS is_missing, count(hr) < 1000000 AS is_small,
       count(min(hr)) OVER () AS partition_count
FROM $study_months
LEFT JOIN $timed_trips USING (pickup_year, pickup_month)
GROUP BY pickup_year, pickup_month
