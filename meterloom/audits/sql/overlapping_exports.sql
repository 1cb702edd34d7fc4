WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS covered FROM exports
)
SELECT
    one.file_id, building, device, one.start_date, one.end_date,
    count(DISTINCT other.file_id) AS overlapping,
    count(DISTINCT other.file_id) FILTER (other.folder = one.folder) AS identical,
    count(DISTINCT covered) AS shared_days
FROM days AS one JOIN days AS other USING (building, device, covered)
WHERE one.file_id <> other.file_id
GROUP BY ALL
