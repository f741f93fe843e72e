-- Each two consecutive points of each ring of the zone map.
WITH polygons AS (
    SELECT locationid, [objectid, generate_subscripts(polygons, 1)] AS polygon, unnest(polygons) AS rings
    FROM zone_shapes
), rings AS (
    SELECT locationid, polygon, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS points FROM polygons
)
SELECT locationid, polygon, ring_no, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
FROM (SELECT * EXCLUDE (points), unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM rings)
