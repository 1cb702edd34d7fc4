SELECT
    file_id, row_no, building, device, time_text, point_name, reading,
    CASE
        WHEN value_text IS NULL THEN 'missing' WHEN reading IS NULL THEN 'invalid' ELSE 'number'
    END AS value_state
FROM parsed
WHERE building IS NOT NULL AND device IS NOT NULL
