WITH kept AS (
    SELECT building, device, point_name, utc_time, arg_max(reading, reading_id) AS reading
    FROM timed_feed GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY building, device, point_name ORDER BY utc_time)
            - row_number() OVER (PARTITION BY building, device, point_name, reading ORDER BY utc_time) AS run
    FROM kept
)
SELECT
    building, device, point_name,
    min(utc_time) AS run_start,
    max(utc_time) AS run_end,
    count(*) AS readings,
    reading
FROM runs
GROUP BY building, device, point_name, reading, run
HAVING readings >= 8 AND run_end >= run_start + INTERVAL 2 HOUR
