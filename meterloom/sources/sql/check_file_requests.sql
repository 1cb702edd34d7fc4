WITH requests AS (
    SELECT request_id, trim(file_path, ' ') AS path FROM file_requests
),
judged AS (
    SELECT
        request_id,
        CASE
            WHEN coalesce(path, '') = '' THEN 'BLANK'
            WHEN EXISTS (FROM inbox_files WHERE starts_with(file_path, path || '/')) THEN 'DIRECTORY'
            WHEN path NOT IN (SELECT file_path FROM inbox_files) THEN 'NOT_FOUND'
            WHEN NOT regexp_matches(lower(path), '\.(csv|xlsx|xls)$') THEN 'UNSUPPORTED_FORMAT'
            WHEN request_id > min(request_id) OVER (PARTITION BY path) THEN 'REPEATED'
            ELSE 'ACCEPTED'
        END AS verdict
    FROM requests
)
SELECT
    *,
    CASE WHEN verdict = 'ACCEPTED' THEN row_number() OVER (PARTITION BY verdict ORDER BY request_id) END
        AS file_order
FROM judged
