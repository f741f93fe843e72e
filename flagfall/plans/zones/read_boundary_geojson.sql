WITH geometries AS (
    SELECT feature_id, if(json_valid(geometry_json), geometry_json, NULL)::JSON AS geometry FROM crz_boundary
), features AS (
    SELECT feature_id,
           CASE json_extract_string(geometry, 'type')
               WHEN 'Polygon' THEN [try_cast(json_extract(geometry, 'coordinates') AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(json_extract(geometry, 'coordinates') AS DOUBLE[][][][])
           END AS polygons
    FROM geometries
), polygons AS (
    SELECT feature_id, generate_subscripts(polygons, 1)::INT AS polygon_no, unnest(polygons) AS rings FROM features
), rings AS (
    SELECT feature_id, polygon_no, generate_subscripts(rings, 1)::INT AS ring_no, unnest(rings) AS points FROM polygons
)
SELECT feature_id, polygon_no, ring_no, generate_subscripts(points, 1)::INT AS point_no,
       unnest(points)[1] AS longitude, unnest(points)[2] AS latitude
FROM rings
