WITH changes AS (
    SELECT outcome, pulocationid, treated, avg(level) FILTER (week >= 105) - avg(level) FILTER (week < 105) AS change
    FROM $zone_weeks UNPIVOT (level FOR outcome IN (trips, fares))
    GROUP BY ALL
), designs AS (
    SELECT *, unnest(if(treated OR borough = 'Manhattan', ['all', 'manhattan'], ['all'])) AS control_group
    FROM changes
    LEFT JOIN zone_lookup ON locationid = pulocationid
)
SELECT outcome, control_group,
       count(*) FILTER (treated) AS treated_zones, count(*) FILTER (NOT treated) AS control_zones,
       avg(change) FILTER (treated) - avg(change) FILTER (NOT treated) AS effect,
       sqrt(var_samp(change) FILTER (treated) / treated_zones + var_samp(change) FILTER (NOT treated) / control_zones)
           AS std_error
FROM designs
GROUP BY outcome, control_group
