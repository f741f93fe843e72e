-- DuckDB takes a repeated local time as its later instant, so the offset is read an hour earlier where that is smaller.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       coalesce(if(isnan(passenger_count), NULL, passenger_count), 1) AS passenger_count,
       trip_distance,
       coalesce(if(isnan(ratecodeid), NULL, ratecodeid), 99) AS ratecodeid,
       coalesce(store_and_fwd_flag, 'U') AS store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount,
       coalesce(if(isnan(congestion_surcharge), NULL, congestion_surcharge), 0) AS congestion_surcharge,
       coalesce(if(isnan(airport_fee), NULL, airport_fee), 0) AS airport_fee,
       coalesce(if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee), 0) AS cbd_congestion_fee,
       pickup_hour, pickup_weekday, pickup_is_weekend,
       least(
           timezone('UTC', timezone('America/New_York', tpep_pickup_datetime)),
           timezone('UTC', timezone('America/New_York', tpep_pickup_datetime - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR
       ) AS tpep_pickup_datetime_utc,
       least(
           timezone('UTC', timezone('America/New_York', tpep_dropoff_datetime)),
           timezone('UTC', timezone('America/New_York', tpep_dropoff_datetime - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR
       ) AS tpep_dropoff_datetime_utc,
       post_congestion_pricing, pickup_borough, pickup_zone_name, is_crz_zone AS pickup_is_crz_zone,
       pickup_year, pickup_month
FROM $named_trips
LEFT JOIN $crz_zone_flags USING (pulocationid)
