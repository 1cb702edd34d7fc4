SELECT
    folder, point_name, units,
    count(*) AS readings,
    count(*) FILTER (utc_time IS NULL) AS untimed,
    min(utc_time) AS first_time,
    max(utc_time) AS last_time,
    min(reading) AS min_reading,
    max(reading) AS max_reading
FROM exported_values LEFT JOIN standard USING (point_name)
GROUP BY ALL
