SELECT
    file_id,
    count(*) AS source_rows,
    count(*) - count(building || device) AS no_device,
    count(building || device) FILTER (time_text IS NULL) AS no_time,
    count(building || device || time_text) FILTER (point_name IS NULL) AS no_point,
    count(building || device || time_text || point_name) FILTER (value_text IS NULL) AS no_value,
    count(*) FILTER (complete)
        - count(DISTINCT (building, device, time_text, point_name)) FILTER (complete) AS merged,
    count(DISTINCT (building, device, time_text, point_name)) FILTER (complete) AS cells
FROM parsed
GROUP BY file_id
