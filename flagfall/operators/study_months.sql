-- The months of the study window.
SELECT year(first_day)::INT AS pickup_year, month(first_day)::INT AS pickup_month,
       strftime(first_day, '%Y-%m') AS year_month
FROM range(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(first_day)
