-- The ellipsoidal Lambert conformal conic projection, in the symbols of Snyder's manual.
WITH latitudes AS (
    SELECT *, sqrt(2 / 298.257222101 - 1 / pow(298.257222101, 2)) AS e,
           [radians(40 + 40 / 60), radians(41 + 2 / 60), radians(40 + 10 / 60), radians(latitude)] AS phis
    FROM $read_boundary_geojson
), terms AS (
    SELECT *,
           [cos(phi) / sqrt(1 - pow(e * sin(phi), 2)) FOR phi IN phis] AS m,
           [tan(pi() / 4 - phi / 2) / pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2) FOR phi IN phis] AS t
    FROM latitudes
), cone AS (
    SELECT *, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 * m[1] / (n * pow(t[1], n)) AS af FROM terms
)
SELECT feature_id, polygon_no, ring_no, point_no,
       (300000 + af * pow(t[4], n) * sin(n * radians(longitude + 74))) * 3937 / 1200 AS x,
       (af * pow(t[3], n) - af * pow(t[4], n) * cos(n * radians(longitude + 74))) * 3937 / 1200 AS y
FROM cone
