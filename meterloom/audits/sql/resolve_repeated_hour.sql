WITH marked AS (
    SELECT
        *,
        wall_time <= lag(wall_time) OVER (
            PARTITION BY file_id, building, device, point_name, wall_time::DATE ORDER BY row_no
        ) AS steps_back
    FROM usable_rows WHERE status = 'ambiguous'
),
passes AS (
    SELECT
        *,
        CASE WHEN bool_or(steps_back) OVER (
            PARTITION BY file_id, building, device, point_name, wall_time::DATE ORDER BY row_no
        ) THEN 2 ELSE 1 END AS hour_pass
    FROM marked
)
SELECT
    file_id, row_no, hour_pass,
    wall_time + to_hours(6 + hour_pass) + INTERVAL 15 MINUTE AS utc_time,
    reading
FROM passes
