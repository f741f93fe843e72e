WITH levels AS MATERIALIZED $zone_months, changes AS (
    SELECT own.year_month, own.treated, own.level - base.level AS change
    FROM levels AS own
    JOIN levels AS base ON base.pulocationid = own.pulocationid AND base.year_month = '2024-12'
)
SELECT year_month, date_diff('month', DATE '2025-01-01', (year_month || '-01')::DATE)::INT AS months_from_toll,
       avg(change) FILTER (treated) - avg(change) FILTER (NOT treated) AS effect,
       sqrt(var_samp(change) FILTER (treated) / count(*) FILTER (treated)
            + var_samp(change) FILTER (NOT treated) / count(*) FILTER (NOT treated)) AS std_error
FROM changes
GROUP BY year_month
ORDER BY year_month
