WITH cells AS (
    SELECT
        *,
        regexp_full_match(
            trim(replace(cell, ',', ''), ' '), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)'
        ) AS is_number
    FROM cleaned
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (building, device, time_text, point_name, value_text))
)
SELECT
    file_id,
    column_name,
    count(cell) AS present,
    count(*) FILTER (is_number) AS numbers,
    present = numbers AS is_numeric,
    min(row_no) FILTER (NOT is_number) AS first_bad_row,
    arg_min(cell, row_no) FILTER (NOT is_number) AS first_bad_text
FROM cells
GROUP BY file_id, column_name
