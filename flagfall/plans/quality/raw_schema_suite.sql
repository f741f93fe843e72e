WITH required AS (
    SELECT unnest(names) AS name, allowed
    FROM (VALUES
        (['VendorID', 'PULocationID', 'DOLocationID', 'payment_type'], ['int64']),
        (['tpep_pickup_datetime', 'tpep_dropoff_datetime'], ['timestamp[us]', 'timestamp[ns]']),
        (['store_and_fwd_flag'], ['string']),
        (['passenger_count', 'trip_distance', 'RatecodeID', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
          'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'], ['double'])
    ) AS by_type(names, allowed)
), wanted AS (
    SELECT file_name, unnest((SELECT list(required) FROM required), max_depth := 2) FROM $listed_months
), found AS (
    SELECT wanted.file_name, name, count(column_name) > 0 AS present,
           coalesce(bool_or(list_contains(allowed, column_type)), false) AS typed
    FROM wanted
    LEFT JOIN (SELECT file_name, unnest(footer, max_depth := 2) FROM trip_files) AS published
        ON published.file_name = wanted.file_name AND column_name = name
    GROUP BY ALL
)
SELECT file_name, 'column_exists' AS check_name, name AS column_name, present AS success FROM found
UNION ALL SELECT file_name, 'column_type', name, typed FROM found
UNION ALL SELECT file_name, 'columns_match', '*', bool_and(present) FROM found GROUP BY file_name
UNION ALL SELECT file_name, 'row_count', '*', file_name IN (SELECT source_file FROM $raw_trips) FROM $listed_months
