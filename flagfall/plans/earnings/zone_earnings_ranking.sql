WITH earnings AS (
    SELECT pickup_is_weekend, pickup_hour, pulocationid, count(*) AS trips,
           (sum(fare_amount) + coalesce(sum(tip_amount), 0)) / sum(trip_minutes / 60) AS earnings_per_hour
    FROM $timed_trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT pickup_is_weekend, pickup_hour,
       row_number() OVER (
           PARTITION BY pickup_is_weekend, pickup_hour ORDER BY round(earnings_per_hour, 6) DESC, pulocationid
       )::INT AS zone_rank,
       pulocationid, trips, earnings_per_hour
FROM earnings
QUALIFY zone_rank <= 5
