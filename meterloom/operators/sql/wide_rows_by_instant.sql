WITH cells AS (
    SELECT building, device, utc_time, point_name, avg(reading) AS reading
    FROM usable_rows GROUP BY ALL
),
origins AS (
    SELECT
        building, device, utc_time,
        count(DISTINCT time_text) AS spellings,
        count(DISTINCT file_id) AS files
    FROM usable_rows GROUP BY ALL
)
SELECT
    building, device, utc_time,
    list(point_name ORDER BY point_name) AS point_names,
    list(reading ORDER BY point_name) AS readings,
    spellings, files
FROM cells JOIN origins USING (building, device, utc_time)
GROUP BY ALL
