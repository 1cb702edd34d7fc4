WITH winners AS (
    FROM exports JOIN staged_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY file_id DESC, building DESC) = 1
),
unknown_points AS (
    SELECT file_id, building, device, point_name, min(row_no) AS first_row
    FROM cleaned ANTI JOIN standard USING (point_name)
    GROUP BY ALL
),
lists AS (
    SELECT file_id, building, device, string_agg(point_name, ', ' ORDER BY first_row) AS fields
    FROM unknown_points GROUP BY ALL
),
messages AS (
    SELECT
        folder,
        unnest([1, 2, 3, 4, 5]) AS seq,
        unnest(['INFO', 'INFO', 'INFO', 'INFO', 'WARNING']) AS severity,
        unnest([
            'Input File Path: ' || file_name,
            'Action Performed: Pivoting and Timestamp Formatting',
            format('Output File Path: {}/{}.csv, Date Range: {} to {}', folder, stem, start_date, end_date),
            format('Output Unit File Path: {}/{}_units.csv', folder, stem),
            'The following field(s) is not recognized: ' || fields
                || '. Please review and add units if the field(s) is valid.'
        ]) AS message
    FROM winners LEFT JOIN lists USING (file_id, building, device)
)
FROM messages WHERE message IS NOT NULL
