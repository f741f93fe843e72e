WITH takings AS (
    SELECT pulocationid AS target_zone, isodow(hr) >= 6 AS is_weekend, hour(hr)::INT AS hour_of_day,
           avg(fares) AS expected_takings,
           greatest(avg(fares) - 1.645 * stddev_samp(fares) / sqrt(count(*)), 0) AS cautious_takings
    FROM $zone_hour_grid
    GROUP BY ALL
), options AS (
    SELECT id AS current_zone, id AS target_zone FROM range(1, 264) AS zones(id)
    UNION ALL SELECT locationid, neighbor_id FROM $zone_adjacency WHERE locationid BETWEEN 1 AND 263
)
SELECT current_zone, is_weekend, hour_of_day,
       row_number() OVER (
           PARTITION BY current_zone, is_weekend, hour_of_day
           ORDER BY round(cautious_takings, 6) DESC, target_zone = current_zone DESC, target_zone
       )::INT AS zone_rank,
       target_zone, expected_takings, cautious_takings
FROM options
JOIN takings USING (target_zone)
QUALIFY zone_rank <= 3
