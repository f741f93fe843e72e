WITH cells AS (
    SELECT unnest([
               'store_and_fwd_flag', 'passenger_count', 'ratecodeid', 'congestion_surcharge', 'airport_fee',
               'cbd_congestion_fee'
           ]) AS column_name,
           unnest([store_and_fwd_flag]) AS text,
           unnest([NULL, passenger_count, ratecodeid, congestion_surcharge, airport_fee, cbd_congestion_fee]) AS number
    FROM $clean_trips
), present AS (
    FROM cells WHERE text IS NOT NULL OR NOT isnan(number)
), modes AS (
    SELECT column_name, number, text, count(*) AS copies,
           sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS filled
    FROM present
    GROUP BY column_name, number, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY copies DESC, number, text) = 1
)
SELECT column_name, total - coalesce(filled, 0) AS missing_rows, coalesce(filled, 0) AS present_rows,
       number AS mode_number, text AS mode_text, coalesce(copies, 0) AS mode_rows
FROM (SELECT column_name, count(*) AS total FROM cells GROUP BY column_name)
LEFT JOIN modes USING (column_name)
