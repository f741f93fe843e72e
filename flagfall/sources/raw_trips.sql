-- Every trip record in the common layout.
SELECT source_file, vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count::DOUBLE AS passenger_count, trip_distance, ratecodeid::DOUBLE AS ratecodeid, store_and_fwd_flag,
       pulocationid::BIGINT AS pulocationid, dolocationid::BIGINT AS dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       cbd_congestion_fee
FROM (FROM trips_v1 UNION ALL BY NAME FROM trips_v2 UNION ALL BY NAME FROM trips_v3)
