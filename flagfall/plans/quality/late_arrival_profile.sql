WITH arrivals AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
           date_diff('month', tpep_pickup_datetime, try_strptime(source_file, 'yellow_tripdata_%Y-%m.parquet'))::INT
               AS months_late,
           count(*) AS trips
    FROM $screened_trips
    WHERE is_clean
    GROUP BY ALL
)
SELECT *, 100 * sum(trips) OVER (months ORDER BY months_late) / sum(trips) OVER months AS complete_percent
FROM arrivals
WINDOW months AS (PARTITION BY year_month)
