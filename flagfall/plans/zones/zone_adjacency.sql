WITH borders AS (
    SELECT DISTINCT locationid, least([x0, y0], [x1, y1]) AS a, greatest([x0, y0], [x1, y1]) AS b
    FROM $zone_segments
    WHERE a != b
)
SELECT own.locationid, other.locationid AS neighbor_id,
       sum(sqrt(pow(a[1] - b[1], 2) + pow(a[2] - b[2], 2))) AS shared_length_ft
FROM borders AS own
JOIN borders AS other USING (a, b)
WHERE own.locationid != other.locationid
GROUP BY ALL
