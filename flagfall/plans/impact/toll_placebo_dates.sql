WITH changes AS (
    SELECT cut, pulocationid, treated, avg(trips) FILTER (week >= cut) - avg(trips) FILTER (week < cut) AS change
    FROM (SELECT *, unnest([13, 26, 39, 52, 65, 78, 91]) AS cut FROM $zone_weeks WHERE week < 105)
    GROUP BY ALL
)
SELECT DATE '2023-01-01' + 7 * cut AS placebo_date,
       avg(change) FILTER (treated) - avg(change) FILTER (NOT treated) AS effect,
       sqrt(var_samp(change) FILTER (treated) / count(*) FILTER (treated)
            + var_samp(change) FILTER (NOT treated) / count(*) FILTER (NOT treated)) AS std_error
FROM changes
GROUP BY cut
