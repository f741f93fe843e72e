WITH verdicts AS (
    SELECT file_name, source_file,
           unnest(['between', 'between', 'between', 'between', 'pair_order']) AS check_name,
           unnest(['pulocationid', 'dolocationid', 'fare_amount', 'trip_distance', 'tpep_dropoff_datetime'])
               AS column_name,
           unnest([
               pulocationid BETWEEN 1 AND 265, dolocationid BETWEEN 1 AND 265, fare_amount >= 0, trip_distance >= 0,
               tpep_dropoff_datetime >= tpep_pickup_datetime
           ]) AS holds
    FROM $listed_months
    LEFT JOIN $raw_trips ON source_file = file_name
)
SELECT file_name, check_name, column_name, coalesce(bool_and(holds), true) AS success,
       count(source_file) AS element_count, count(*) FILTER (NOT holds) AS unexpected_count,
       100 * avg((NOT holds)::INT) AS unexpected_percent
FROM verdicts
GROUP BY ALL
