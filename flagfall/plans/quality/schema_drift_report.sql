WITH files AS (
    SELECT file_name, footer, lag(file_name) OVER (ORDER BY file_month) AS previous,
           lead(file_name) OVER (ORDER BY file_month) AS following
    FROM $listed_months
), entries AS (
    SELECT *, lower(column_name) AS name
    FROM (SELECT *, unnest(footer, max_depth := 2), generate_subscripts(footer, 1) AS position FROM files)
    WHERE column_name IS NOT NULL AND column_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, name ORDER BY position) = 1
), pairs AS (
    SELECT coalesce(later.file_name, earlier.following) AS file_name, coalesce(later.name, earlier.name) AS column_name,
           earlier.column_name AS old_name, later.column_name AS new_name,
           earlier.column_type AS old_type, later.column_type AS new_type
    FROM (FROM entries WHERE following IS NOT NULL) AS earlier
    FULL JOIN (FROM entries WHERE previous IS NOT NULL) AS later
        ON later.file_name = earlier.following AND later.name = earlier.name
)
SELECT file_name, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
       old_type AS old_value, new_type AS new_value
FROM pairs
WHERE old_type IS DISTINCT FROM new_type
UNION ALL SELECT file_name, column_name, 'renamed', old_name, new_name FROM pairs WHERE old_name != new_name
