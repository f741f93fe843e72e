SELECT file_name, file_month, coalesce(file_month >= '2023-01-01', false) AS in_window,
       max(file_month) OVER () AS latest_month,
       (max(file_month) OVER () + INTERVAL 1 MONTH)::DATE AS window_end
FROM trip_files
LEFT JOIN $listed_months USING (file_name)
