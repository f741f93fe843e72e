WITH levels AS MATERIALIZED $zone_months, pairs AS (
    SELECT own.pulocationid AS treated_zone, other.pulocationid AS control_zone,
           sqrt(sum(pow(own.level - other.level, 2)) FILTER (year_month < '2025')) AS distance,
           avg(own.level - other.level) FILTER (year_month > '2025')
               - avg(own.level - other.level) FILTER (year_month < '2025') AS effect
    FROM levels AS own
    JOIN levels AS other USING (year_month)
    WHERE own.treated AND other.crz_overlap_fraction = 0
    GROUP BY ALL
)
SELECT treated_zone,
       row_number() OVER (PARTITION BY treated_zone ORDER BY round(distance, 9), control_zone)::INT AS match_rank,
       control_zone, distance, effect
FROM pairs
QUALIFY match_rank <= 3
