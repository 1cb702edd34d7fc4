SELECT
    building,
    device,
    building || '_' || device AS stem,
    count(*) OVER (PARTITION BY building || '_' || device) AS sharing,
    count(*) AS files
FROM file_devices
GROUP BY building, device
QUALIFY sharing > 1
