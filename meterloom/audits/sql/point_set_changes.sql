WITH points AS (
    SELECT DISTINCT building, device, file_id, point_name FROM parsed WHERE complete
),
pairs AS (
    SELECT *, lag(file_id) OVER (PARTITION BY building, device ORDER BY file_id) AS previous_file_id
    FROM (SELECT DISTINCT building, device, file_id FROM points)
    QUALIFY previous_file_id IS NOT NULL
)
SELECT
    building, device, pairs.file_id, point_name, previous_file_id,
    CASE WHEN max(points.file_id) = pairs.file_id THEN 'added' ELSE 'removed' END AS drift
FROM pairs JOIN points USING (building, device)
WHERE points.file_id IN (pairs.file_id, previous_file_id)
GROUP BY building, device, pairs.file_id, point_name, previous_file_id
HAVING count(*) = 1
