WITH gate AS MATERIALIZED (SELECT bool_and(success) AS passed FROM $validate_processed_trips)
SELECT pickup_year, pickup_month, count(*) AS candidate_rows, round(sum(total_amount), 2) AS revenue,
       (FROM gate) AS gate_passed, if((FROM gate), count(*), 0) AS published_rows
FROM $build_processed_trips
GROUP BY pickup_year, pickup_month
