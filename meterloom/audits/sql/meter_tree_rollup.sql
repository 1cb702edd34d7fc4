WITH RECURSIVE meters AS (
    SELECT
        *,
        (
            SELECT avg(reading) FROM usable_feed
            WHERE point_name = 'kW' AND building = meter.building AND device = meter.device
        ) AS own_kw,
        NOT EXISTS (FROM devices WHERE parent_id = meter.device_id) AS is_leaf,
        NOT EXISTS (FROM devices WHERE device_id = meter.parent_id) AS is_root
    FROM devices AS meter
),
paths(device_id, root_id, ancestors) AS (
    SELECT device_id, device_id, []::BIGINT[] FROM meters WHERE is_root
    UNION ALL
    SELECT child.device_id, root_id, list_append(ancestors, paths.device_id)
    FROM paths JOIN devices AS child ON child.parent_id = paths.device_id
),
below AS (
    SELECT ancestor AS device_id, count(*) AS meters_below, sum(own_kw) FILTER (is_leaf) AS leaf_kw
    FROM (SELECT device_id, unnest(ancestors) AS ancestor FROM paths) JOIN meters USING (device_id)
    GROUP BY ancestor
)
SELECT
    device_id,
    root_id,
    len(ancestors)::INT AS depth,
    CASE WHEN root_id IS NOT NULL THEN coalesce(meters_below, 0) END AS devices_below,
    own_kw,
    leaf_kw
FROM meters LEFT JOIN paths USING (device_id) LEFT JOIN below USING (device_id)
