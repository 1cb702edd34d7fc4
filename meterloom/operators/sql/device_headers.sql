WITH points AS (
    SELECT
        file_id, building, device, point_name,
        min(row_no) AS first_row,
        count(*) FILTER (complete) AS complete_rows
    FROM parsed
    WHERE (building || device || point_name) IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_id, building, device, point_name,
    row_number() OVER (PARTITION BY file_id, building, device ORDER BY first_row)::INT AS units_position,
    CASE WHEN complete_rows > 0 THEN
        row_number() OVER (PARTITION BY file_id, building, device, complete_rows > 0 ORDER BY point_name)
    END::INT AS column_position,
    complete_rows
FROM points
