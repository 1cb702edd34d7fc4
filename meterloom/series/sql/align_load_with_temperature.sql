WITH temperatures AS (
    SELECT building, reading AS temperature, utc_time AS temperature_time, device AS temperature_device
    FROM samples WHERE point_name = 'Temperature'
)
SELECT
    samples.building, device, utc_time, reading AS kw, temperature, temperature_time, temperature_device
FROM samples LEFT JOIN temperatures
    ON temperatures.building = samples.building
    AND temperature_time BETWEEN utc_time - INTERVAL 60 MINUTE AND utc_time
WHERE point_name = 'kW'
QUALIFY row_number() OVER (
    PARTITION BY samples.building, device, utc_time ORDER BY temperature_time DESC, temperature_device
) = 1
