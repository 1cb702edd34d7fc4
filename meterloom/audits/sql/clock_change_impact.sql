SELECT
    file_id, building, device,
    wall_time::DATE AS change_date,
    status AS effect,
    count(*) AS source_rows,
    count(DISTINCT wall_time) AS wall_times,
    count(DISTINCT point_name) AS points
FROM parsed
WHERE complete AND status <> 'ok'
GROUP BY ALL
