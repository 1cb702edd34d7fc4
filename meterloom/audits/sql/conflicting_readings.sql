SELECT
    building, device, point_name, utc_time,
    count(*) AS files,
    min(reading) AS min_reading,
    max(reading) AS max_reading,
    max(file_id) AS last_file_id,
    arg_max(reading, file_id) AS last_reading
FROM file_samples
GROUP BY ALL
HAVING max_reading - min_reading > 1e-6
