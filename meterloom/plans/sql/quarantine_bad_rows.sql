WITH judged AS (
    SELECT
        file_id,
        row_no,
        CASE
            WHEN (building || device || time_text || point_name) IS NULL THEN 'MISSING_KEY'
            WHEN value_text IS NULL THEN 'MISSING_VALUE'
            WHEN reading IS NULL THEN 'NON_NUMERIC_VALUE'
            WHEN isinf(reading) THEN 'INFINITE_VALUE'
            WHEN form = 'zoned' THEN 'ZONED_TIMESTAMP'
            WHEN form = 'bad' THEN 'BAD_TIMESTAMP'
            WHEN status = 'nonexistent' THEN 'NONEXISTENT_TIME'
            WHEN status = 'ambiguous' THEN 'AMBIGUOUS_TIME'
        END AS reason
    FROM parsed
)
SELECT file_id, row_no, reason, time_text, value_text
FROM judged JOIN staged_rows USING (file_id, row_no)
WHERE reason IS NOT NULL
