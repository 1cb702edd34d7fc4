WITH RECURSIVE device_days AS (
    SELECT DISTINCT file_id, building, device, local_date FROM usable_rows
),
links AS (
    SELECT DISTINCT one.file_id AS one, other.file_id AS other
    FROM device_days AS one JOIN device_days AS other USING (building, device, local_date)
),
reach(file_id, reached) AS (
    SELECT file_id, file_id FROM row_faults
    UNION
    SELECT file_id, other FROM reach JOIN links ON reached = one
)
SELECT
    reach.file_id,
    min(reached) AS group_id,
    count(*) AS group_files,
    sum(data_rows)::BIGINT AS group_rows
FROM reach JOIN row_faults ON reached = row_faults.file_id
GROUP BY reach.file_id
