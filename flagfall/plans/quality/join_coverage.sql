WITH flags AS MATERIALIZED $crz_zone_flags, staged AS (
    SELECT unnest(if(is_clean, ['raw', 'clean'], ['raw'])) AS stage, pulocationid FROM $screened_trips
)
SELECT stage, count(*) AS trips, count(*) - count(borough) AS without_borough,
       count(*) - count(is_crz_zone) AS without_flag,
       (SELECT count(*) FROM flags) AS zones, (SELECT count(*) FROM flags WHERE is_crz_zone) AS crz_zones
FROM staged
LEFT JOIN flags USING (pulocationid)
LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY stage
