WITH judged AS (
    SELECT
        building, device, point_name, utc_time,
        coalesce(campus, 'unassigned') AS site,
        coalesce(isfinite(reading) AND (device || point_name || wall_time) IS NOT NULL, false) AS usable
    FROM meter_feed LEFT JOIN buildings USING (building) LEFT JOIN clock USING (wall_time)
    WHERE building IS NOT NULL
)
SELECT
    CASE WHEN site IS NULL THEN 'fleet' WHEN building IS NULL THEN 'campus' ELSE 'building' END AS grain,
    coalesce(site, '') AS campus,
    coalesce(building, '') AS building,
    count(*) AS source_rows,
    count(*) FILTER (usable) AS usable_rows,
    count(*) FILTER (usable AND utc_time IS NULL) AS untimed_rows,
    count(*) FILTER (usable AND point_name NOT IN (SELECT point_name FROM standard)) AS unknown_rows,
    count(DISTINCT (judged.building, device)) FILTER (usable) AS device_count
FROM judged
GROUP BY ROLLUP (site, judged.building)
