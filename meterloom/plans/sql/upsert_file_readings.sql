WITH latest AS (
    FROM file_samples JOIN sound_files USING (file_id)
    QUALIFY file_id = max(file_id) OVER (PARTITION BY building, device, point_name, utc_time)
)
SELECT
    building, device, point_name, utc_time,
    coalesce(latest.reading, samples.reading) AS reading,
    file_id,
    CASE
        WHEN file_id IS NULL THEN 'kept' WHEN samples.reading IS NULL THEN 'inserted' ELSE 'updated'
    END AS outcome
FROM samples FULL JOIN latest USING (building, device, point_name, utc_time)
