-- Clean trips with their calendar and timing columns.
SELECT *,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       dayofweek(tpep_pickup_datetime)::INT + 1 AS pickup_weekday,
       isodow(tpep_pickup_datetime) >= 6 AS pickup_is_weekend,
       tpep_pickup_datetime >= '2025-01-05' AS post_congestion_pricing,
       year(tpep_pickup_datetime)::INT AS pickup_year,
       month(tpep_pickup_datetime)::INT AS pickup_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
       tpep_pickup_datetime::DATE AS pickup_date,
       date_trunc('hour', tpep_pickup_datetime) AS hr,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS trip_minutes
FROM $clean_trips
