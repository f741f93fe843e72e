SELECT file_name, count(source_file) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       sum(passenger_count) AS passengers, sum(airport_fee) AS airport_fees, sum(cbd_congestion_fee) AS congestion_fees
FROM $listed_months
LEFT JOIN $raw_trips ON source_file = file_name
WHERE file_month >= '2023-01-01'
GROUP BY file_name
