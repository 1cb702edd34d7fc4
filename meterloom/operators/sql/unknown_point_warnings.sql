WITH points AS (
    SELECT file_id, building, device, point_name, min(row_no) AS first_row
    FROM cleaned ANTI JOIN standard USING (point_name)
    WHERE (building || device || point_name) IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_id, building, device,
    count(*) AS unknown_points,
    string_agg(point_name, ', ' ORDER BY first_row) AS field_list
FROM points
GROUP BY ALL
