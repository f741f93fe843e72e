SELECT pickup_is_crz_zone,
       nullif(corr(trips_dev, precipitation), 'NaN') AS corr_precipitation,
       nullif(corr(trips_dev, temperature_2m), 'NaN') AS corr_temperature,
       nullif(corr(trips_dev, snowfall), 'NaN') AS corr_snowfall
FROM $demeaned_demand
GROUP BY ALL
