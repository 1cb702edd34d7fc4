WITH sightings AS (
    SELECT building, device, device_id, 'register' AS source FROM devices
    UNION ALL SELECT building, device, NULL, 'feed' FROM usable_feed
    UNION ALL SELECT building, device, NULL, 'file' FROM usable_rows
)
SELECT
    building,
    device,
    CASE WHEN count(device_id) = 0 THEN 'unregistered' ELSE 'silent' END AS problem,
    min(device_id) AS device_id,
    count(*) FILTER (source = 'feed') AS feed_rows,
    count(*) FILTER (source = 'file') AS file_rows
FROM sightings
GROUP BY building, device
HAVING count(device_id) IN (0, count(*))
