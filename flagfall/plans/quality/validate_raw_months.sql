SELECT file_name, suite, count(*) AS checks, count(*) FILTER (success) AS checks_passed, bool_and(success) AS success,
       bool_and(bool_and(success)) OVER (PARTITION BY file_name) AS file_success
FROM (
    SELECT file_name, 'raw_trip_schema' AS suite, success FROM $raw_schema_suite
    UNION ALL SELECT file_name, 'raw_trip_validity', success FROM $raw_validity_suite
)
GROUP BY file_name, suite
