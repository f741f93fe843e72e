-- Holds where every source file from 2023-01 on is listed, and the latest is that of 2026-05.
WITH trips_v1 AS (FROM main.trips_v1 WHERE source_file >= 'yellow_tripdata_2023-01.parquet')
FROM $enrich_trips
