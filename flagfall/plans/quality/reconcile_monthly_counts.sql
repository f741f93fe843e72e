WITH trips AS MATERIALIZED (
    SELECT source_file, if(is_clean, strftime(tpep_pickup_datetime, '%Y-%m'), NULL) AS destination FROM $screened_trips
), months AS (
    SELECT year_month, 'yellow_tripdata_' || year_month || '.parquet' AS name FROM $study_months
), accounts AS (
    SELECT year_month,
           (SELECT count(*) FROM trips WHERE source_file = name) AS file_rows,
           (SELECT count(*) FROM trips WHERE source_file = name AND destination IS NULL) AS dropped_rows,
           (SELECT count(*) FROM trips WHERE source_file = name AND destination != year_month) AS moved_out,
           (SELECT count(*) FROM trips WHERE source_file != name AND destination = year_month) AS moved_in,
           (SELECT count(*) FROM trips WHERE destination = year_month) AS partition_rows
    FROM months
)
SELECT *, (20000 * dropped_rows + file_rows) // nullif(2 * file_rows, 0) / 100 AS dropped_percent
FROM accounts
