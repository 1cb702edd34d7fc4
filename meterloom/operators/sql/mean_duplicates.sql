SELECT
    file_id, building, device, time_text, point_name,
    count(*) AS source_rows,
    avg(reading) AS reading,
    min(reading) AS min_reading,
    max(reading) AS max_reading
FROM parsed
WHERE complete AND reading IS NOT NULL
GROUP BY ALL
HAVING NOT (min_reading = '-inf' AND max_reading = 'inf')
