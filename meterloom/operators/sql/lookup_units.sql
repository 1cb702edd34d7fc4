SELECT
    building, device, point_name,
    coalesce(
        (SELECT arg_max(units, override_id) FROM unit_overrides WHERE point_name = feed.point_name),
        (SELECT units FROM standard WHERE point_name = feed.point_name)
    ) AS units,
    count(*) AS source_rows,
    min(reading_id) AS first_reading_id
FROM meter_feed AS feed
WHERE (building || device || point_name) IS NOT NULL
GROUP BY building, device, point_name
