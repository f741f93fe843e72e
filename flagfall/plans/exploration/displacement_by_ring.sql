WITH RECURSIVE flags AS MATERIALIZED $crz_zone_flags, borders AS MATERIALIZED $zone_adjacency, walks AS (
    SELECT pulocationid, 0 AS steps FROM flags WHERE is_crz_zone
    UNION
    SELECT neighbor_id, steps + 1 FROM walks JOIN borders ON locationid = pulocationid
    WHERE steps < (SELECT count(*) FROM flags)
), rings AS (
    SELECT pulocationid, coalesce(min(steps), -1) AS ring FROM flags LEFT JOIN walks USING (pulocationid) GROUP BY ALL
)
SELECT ring, count(DISTINCT pulocationid) AS zones,
       count(*) FILTER (NOT post_congestion_pricing) AS trips_before,
       count(*) FILTER (post_congestion_pricing) AS trips_after,
       100 * (trips_after / 512) / (nullif(trips_before, 0) / 735) AS daily_index
FROM rings
LEFT JOIN $timed_trips USING (pulocationid)
GROUP BY ring
