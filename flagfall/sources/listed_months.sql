-- The listing's trip files, with their month.
SELECT *, try_cast(file_name[17:23] || '-01' AS DATE) AS file_month
FROM trip_files
WHERE regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
