WITH delivered AS (
    SELECT *, received_at >= '2025-01-16' AS is_second FROM exports JOIN staged_files USING (file_id)
)
SELECT
    folder,
    file_id,
    data_rows,
    CASE
        WHEN NOT is_second THEN 'kept'
        WHEN bool_and(is_second) OVER (PARTITION BY folder) THEN 'created'
        ELSE 'replaced'
    END AS outcome
FROM delivered
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY is_second DESC, file_id DESC, building DESC) = 1
