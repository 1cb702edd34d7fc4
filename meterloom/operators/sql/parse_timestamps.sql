SELECT time_text, count(*) AS source_rows, form AS status, wall_time
FROM parsed
WHERE time_text IS NOT NULL
GROUP BY time_text, form, wall_time
