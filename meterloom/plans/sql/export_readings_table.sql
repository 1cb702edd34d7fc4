WITH kept AS (
    FROM usable_feed WHERE status <> 'nonexistent'
),
folders AS (
    SELECT
        building,
        device,
        stem || '_' || min(local_date) || '_' || max(local_date) AS folder,
        count(DISTINCT point_name) AS points
    FROM kept JOIN stems USING (building, device)
    GROUP BY building, device, stem
),
winners AS (
    FROM folders WHERE folder IS NOT NULL
    QUALIFY building = max(building) OVER (PARTITION BY folder)
)
SELECT
    folder,
    row_number() OVER (PARTITION BY folder ORDER BY wall_time) AS line_no,
    time_label,
    count(DISTINCT point_name) AS filled,
    points - filled AS blank
FROM kept JOIN winners USING (building, device)
GROUP BY folder, wall_time, time_label, points
