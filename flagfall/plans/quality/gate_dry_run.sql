WITH verdicts AS (
    SELECT unnest(map_entries(MAP {
        'between pulocationid': pulocationid BETWEEN 1 AND 263,
        'between dolocationid': dolocationid BETWEEN 1 AND 263,
        'between fare_amount': fare_amount >= 0,
        'between trip_distance': trip_distance >= 0,
        'between pickup_year': year(tpep_pickup_datetime) BETWEEN 2023 AND 2026,
        'pair_order tpep_dropoff_datetime': tpep_dropoff_datetime >= tpep_pickup_datetime,
        'not_null passenger_count': passenger_count IS NOT NULL,
        'not_null ratecodeid': ratecodeid IS NOT NULL,
        'not_null store_and_fwd_flag': store_and_fwd_flag IS NOT NULL,
        'not_null congestion_surcharge': congestion_surcharge IS NOT NULL,
        'not_null airport_fee': airport_fee IS NOT NULL,
        'not_null cbd_congestion_fee': cbd_congestion_fee IS NOT NULL
    }), max_depth := 2)
    FROM $raw_trips
)
SELECT split_part(key, ' ', 1) AS check_name, split_part(key, ' ', 2) AS column_name,
       coalesce(bool_and(value), true) AS success, count(*) AS element_count,
       count(*) FILTER (NOT value) AS unexpected_count, 100 * avg((NOT value)::INT) AS unexpected_percent
FROM verdicts
GROUP BY key
