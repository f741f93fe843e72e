WITH processed AS MATERIALIZED $build_processed_trips, figures AS (
    SELECT (SELECT count(*) FROM $raw_trips) AS raw_rows,
           coalesce(sum(size), 0)::BIGINT AS processed_rows,
           count(*) AS partition_count,
           (SELECT date_diff('month', DATE '2023-01-01', max(file_month)) + 1 FROM $listed_months)
               AS expected_partitions,
           coalesce(min(size) < 1000000, false) AS small_partition_warning,
           (SELECT count(*) FROM (
               SELECT 1 FROM $known_zones JOIN processed USING (pickup_zone_name)
               GROUP BY pickup_zone_name HAVING bool_and(pickup_is_crz_zone IS NOT DISTINCT FROM expected)
           )) AS known_zones_ok
    FROM (SELECT count(*) AS size FROM processed GROUP BY pickup_year, pickup_month)
)
SELECT raw_rows, processed_rows, raw_rows - processed_rows AS dropped_rows,
       (20000 * dropped_rows + raw_rows) // nullif(2 * raw_rows, 0) / 100 AS dropped_percent,
       partition_count, expected_partitions, small_partition_warning, known_zones_ok,
       raw_rows > 0 AND processed_rows > 0 AND partition_count = expected_partitions AND known_zones_ok = 13 AS passed
FROM figures
