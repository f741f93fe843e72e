SELECT pickup_is_crz_zone,
       CASE WHEN precipitation + snowfall IS NULL THEN 'unknown'
            WHEN snowfall > 0 THEN 'snow'
            WHEN precipitation >= 2.5 THEN 'heavy_rain'
            WHEN precipitation > 0 THEN 'rain'
            ELSE 'dry'
       END AS weather_kind,
       count(*) AS hour_count, avg(trips) AS avg_trips, avg(trips_dev) AS avg_trips_dev
FROM $demeaned_demand
GROUP BY ALL
