WITH claims AS (
    SELECT
        *,
        file_id IN (
            SELECT file_id FROM staged_files
            WHERE received_at::DATE BETWEEN DATE '2025-01-11' AND DATE '2025-01-17'
        ) AS withdrawn
    FROM file_samples JOIN sound_files USING (file_id)
),
stored AS (
    FROM claims
    QUALIFY file_id = max(file_id) OVER (PARTITION BY building, device, point_name, utc_time)
),
remaining AS (
    FROM claims WHERE NOT withdrawn
    QUALIFY file_id = max(file_id) OVER (PARTITION BY building, device, point_name, utc_time)
)
SELECT
    building, device, point_name, utc_time,
    stored.file_id AS withdrawn_file_id,
    stored.reading AS withdrawn_reading,
    remaining.file_id,
    coalesce(remaining.reading, samples.reading) AS reading,
    CASE
        WHEN remaining.file_id IS NOT NULL THEN 'earlier_file'
        WHEN samples.reading IS NOT NULL THEN 'feed'
        ELSE 'deleted'
    END AS outcome
FROM stored
LEFT JOIN remaining USING (building, device, point_name, utc_time)
LEFT JOIN samples USING (building, device, point_name, utc_time)
WHERE stored.withdrawn
