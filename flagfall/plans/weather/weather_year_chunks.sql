WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', last_day(max(file_month)), INTERVAL 1 DAY))::DATE AS day
    FROM $listed_months
), chunks AS (
    SELECT year(day)::INT AS chunk_year, min(day) AS chunk_start, max(day) AS chunk_end FROM days GROUP BY ALL
)
SELECT chunk_year, chunk_start, chunk_end, count(response_id) AS responses,
       count(*) FILTER (response_id IN (SELECT response_id FROM $weather_readings)) > 0 AS answered
FROM chunks
LEFT JOIN weather_responses ON start_date = chunk_start AND end_date = chunk_end
GROUP BY ALL
