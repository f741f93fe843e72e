WITH gaps AS (
    SELECT year_month, vendorid,
           round(if(isnan(total_amount), NULL, total_amount) - list_sum([
               charge FOR charge IN [
                   0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                   congestion_surcharge, airport_fee, cbd_congestion_fee
               ] IF NOT isnan(charge)
           ]), 2) AS gap
    FROM $timed_trips
)
SELECT year_month, vendorid, count(*) AS trips, count(*) - count(gap) AS without_total,
       count(*) FILTER (gap != 0) AS mismatched, sum(gap) AS total_minus_charges
FROM gaps
GROUP BY ALL
