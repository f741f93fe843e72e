WITH records AS MATERIALIZED (
    SELECT *, 1 AS edition FROM $raw_trips UNION ALL BY NAME FROM trips_reissued
), steps AS (
    SELECT source_file, edition, lag(edition, 1, 1) OVER (PARTITION BY source_file ORDER BY edition) AS previous_edition
    FROM trips_reissued
    GROUP BY source_file, edition
), earlier AS (
    SELECT records.* REPLACE (steps.edition AS edition)
    FROM records JOIN steps ON steps.source_file = records.source_file AND previous_edition = records.edition
), later AS (
    FROM records WHERE edition > 1
), changes AS (
    SELECT source_file, edition, 'kept' AS kind FROM (FROM later INTERSECT ALL FROM earlier)
    UNION ALL SELECT source_file, edition, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT source_file, edition, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT source_file, edition, previous_edition, count(*) FILTER (kind = 'kept') AS kept_rows,
       count(*) FILTER (kind = 'added') AS added_rows, count(*) FILTER (kind = 'removed') AS removed_rows
FROM steps
JOIN changes USING (source_file, edition)
GROUP BY ALL
