WITH zoned AS (
    SELECT DISTINCT
        building,
        wall_time,
        CASE
            WHEN zone_name LIKE '%/%' AND zone_name NOT LIKE 'SystemV/%'
                AND zone_name IN (SELECT name FROM pg_timezone_names()) THEN zone_name
            ELSE 'America/Los_Angeles'
        END AS zone_used
    FROM meter_feed LEFT JOIN buildings USING (building)
    WHERE building IS NOT NULL AND wall_time IS NOT NULL
),
tried AS (
    SELECT
        *,
        list_filter(
            [timezone(zone_used, wall_time) + to_minutes(30 * step) FOR step IN range(-4, 5)],
            lambda t: timezone(zone_used, t) = wall_time
        ) AS fitting,
        CASE WHEN len(fitting) = 1 THEN fitting[1] + INTERVAL 15 MINUTE END AS instant
    FROM zoned
)
SELECT
    building,
    wall_time,
    zone_used,
    ['nonexistent', 'ok', 'ambiguous'][len(fitting) + 1] AS status,
    timezone('UTC', instant) AS utc_time,
    date_diff('minute', utc_time, timezone(zone_used, instant))::INT AS offset_minutes
FROM tried
