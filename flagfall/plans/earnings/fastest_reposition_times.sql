WITH RECURSIVE direct AS MATERIALIZED (
    SELECT pulocationid AS from_zone, dolocationid AS to_zone,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS direct_seconds
    FROM (
        SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
        FROM $clean_trips
    )
    WHERE pulocationid != dolocationid AND seconds > 0
    GROUP BY ALL
    HAVING count(*) >= 3
), best (from_zone, to_zone, cost) USING KEY (from_zone, to_zone) AS (
    SELECT from_zone, to_zone, [direct_seconds, 1] FROM direct
    UNION ALL
    SELECT best.from_zone, direct.to_zone, min([best.cost[1] + direct_seconds, best.cost[2] + 1]) AS extended
    FROM best
    JOIN direct ON direct.from_zone = best.to_zone AND direct.to_zone != best.from_zone
    LEFT JOIN recurring.best AS known ON known.from_zone = best.from_zone AND known.to_zone = direct.to_zone
    GROUP BY best.from_zone, direct.to_zone, known.cost
    HAVING known.cost IS NULL OR extended < known.cost
)
SELECT from_zone, to_zone, cost[1] AS travel_seconds, cost[2]::INT AS legs, direct_seconds
FROM best
LEFT JOIN direct USING (from_zone, to_zone)
