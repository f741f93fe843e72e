WITH records AS (
    SELECT *, row_number() OVER (ride ORDER BY fare_amount DESC) > 1 AS is_repeat,
           bool_or(fare_amount < 0) OVER ride AS is_voided
    FROM $screened_trips
    WINDOW ride AS (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
                     abs(fare_amount)
    )
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
       count(*) FILTER (is_repeat) AS repeated_trips, count(*) FILTER (is_voided AND NOT is_repeat) AS voided_trips,
       100 * avg((is_repeat OR is_voided)::INT) AS phantom_percent,
       round(sum(if(is_repeat OR is_voided, fare_amount, 0)), 2) AS phantom_fares
FROM records
WHERE is_clean
GROUP BY ALL
