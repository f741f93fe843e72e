SELECT pulocationid, year(hr)::INT AS pickup_year, month(hr)::INT AS pickup_month, count(*) AS hour_count,
       count(*) FILTER (trips = 0) AS empty_hours, sum(trips)::BIGINT AS trips, sum(fares) AS fare_total,
       max(trips) AS peak_trips
FROM $zone_hour_grid
GROUP BY ALL
