-- Every zone that has a flag, in every month of the window.
WITH grid AS (
    SELECT *, unnest((SELECT list(year_month) FROM $study_months)) AS year_month
    FROM $crz_zone_flags
    WHERE pulocationid BETWEEN 1 AND 263
)
SELECT pulocationid, is_crz_zone AS treated, crz_overlap_fraction, year_month, ln(1 + count(hr)) AS level
FROM grid
LEFT JOIN $timed_trips USING (pulocationid, year_month)
GROUP BY ALL
