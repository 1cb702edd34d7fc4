WITH contents AS (
    SELECT
        file_id,
        list_sort(list(to_json([building, device, time_text, point_name, value_text])::VARCHAR)) AS lines
    FROM staged_rows
    GROUP BY file_id
)
SELECT
    file_id,
    min(file_id) OVER (PARTITION BY lines) AS original_id,
    count(*) OVER (PARTITION BY lines) AS copies,
    len(lines) AS source_rows
FROM contents
QUALIFY copies > 1
