WITH outcomes AS (
    SELECT invalid_zone, negative_fare, negative_distance, dropoff_before_pickup, bad_timestamp,
           invalid_zone OR negative_fare OR negative_distance OR dropoff_before_pickup OR bad_timestamp AS any_rule,
           any_rule IS NULL AS undecided, is_clean AS kept, true AS total
    FROM $screened_trips
)
SELECT measure, count(*) FILTER (applies) AS row_count,
       (200000 * row_count + count(*)) // (2 * count(*)) / 1000 AS percent_of_total
FROM outcomes UNPIVOT INCLUDE NULLS (applies FOR measure IN (COLUMNS(*)))
GROUP BY measure
