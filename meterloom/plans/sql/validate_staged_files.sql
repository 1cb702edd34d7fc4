SELECT
    file_id,
    coalesce(data_rows, 0) AS data_rows,
    nullif(array_to_string(list_filter(
        ['building', 'device', 'timestamp', 'pointName', 'value'],
        lambda required: list_position(header_names, required) IS NULL
    ), ', '), '') AS missing_columns,
    CASE
        WHEN coalesce(len(header_names), 0) = 0 THEN 'EMPTY_INPUT'
        WHEN missing_columns IS NOT NULL THEN 'MISSING_COLUMNS'
        WHEN row_faults.data_rows IS NULL THEN 'EMPTY_INPUT'
        ELSE row_faults.error_code
    END AS error_code
FROM staged_files LEFT JOIN row_faults USING (file_id)
