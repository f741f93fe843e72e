SELECT *
FROM $raw_trips
WHERE source_file IN (SELECT file_name FROM $listed_months WHERE file_month >= '2023-01-01')
