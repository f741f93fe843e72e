-- Each zone's area, and the part of it in the toll area. Between two consecutive x positions at which edges end or
-- cross, the covered height changes linearly, so the height on the middle line times the width is exact.
WITH zone_edges AS MATERIALIZED (
    SELECT *, false AS is_toll FROM $zone_segments WHERE x0 != x1
), toll_edges AS (
    SELECT [feature_id, polygon_no] AS polygon, ring_no, x AS x0, y AS y0,
           lead(x) OVER ring AS x1, lead(y) OVER ring AS y1, true AS is_toll
    FROM $reproject_boundary
    WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY point_no)
), extents AS (
    SELECT locationid, min(least(x0, x1)) AS west, max(greatest(x0, x1)) AS east FROM zone_edges GROUP BY locationid
), edges AS MATERIALIZED (
    SELECT *, least(x0, x1) AS low, greatest(x0, x1) AS high, (y1 - y0) / (x1 - x0) AS slope
    FROM (
        FROM zone_edges
        UNION ALL
        SELECT locationid, toll_edges.* FROM extents JOIN toll_edges ON least(x0, x1) < east AND greatest(x0, x1) > west
        WHERE x0 != x1
    )
), cuts AS (
    SELECT locationid, unnest([low, high]) AS x FROM edges
    UNION
    SELECT a.locationid, a.x0 + (b.y0 + b.slope * (a.x0 - b.x0) - a.y0) / nullif(a.slope - b.slope, 0) AS x
    FROM edges AS a
    JOIN edges AS b ON a.locationid = b.locationid AND a.low < b.high AND b.low < a.high
    WHERE x > greatest(a.low, b.low) AND x < least(a.high, b.high)
), slabs AS (
    SELECT locationid, lead(x) OVER (PARTITION BY locationid ORDER BY x) AS next_x, x
    FROM cuts JOIN extents USING (locationid)
    WHERE x BETWEEN west AND east
), crossings AS (
    SELECT slabs.*, is_toll, polygon, ring_no, y0 + slope * ((x + next_x) / 2 - x0) AS y
    FROM slabs JOIN edges ON edges.locationid = slabs.locationid AND low <= x AND next_x <= high
), ring_steps AS (
    SELECT *, if(ring_no = 1, 1, 2)
              * (row_number() OVER (PARTITION BY locationid, x, is_toll, polygon, ring_no ORDER BY y) % 2 * 2 - 1)
              AS step
    FROM crossings
), polygon_steps AS (
    SELECT *,
           sum(step) OVER (PARTITION BY locationid, x, is_toll, polygon ORDER BY y ROWS UNBOUNDED PRECEDING) AS depth,
           (depth = 1)::INT - (depth - step = 1)::INT AS entered
    FROM ring_steps
), pieces AS (
    SELECT locationid, (next_x - x) * (lead(y) OVER northwards - y) AS area,
           sum(if(is_toll, 0, entered)) OVER northwards > 0 AS in_zone,
           sum(if(is_toll, entered, 0)) OVER northwards > 0 AS in_toll
    FROM polygon_steps
    WINDOW northwards AS (PARTITION BY locationid, x ORDER BY y)
)
SELECT locationid, sum(area) AS area, coalesce(sum(area) FILTER (in_toll), 0) AS toll_area
FROM pieces
WHERE in_zone
GROUP BY locationid
