WITH pairs AS (
    SELECT
        building, device, point_name,
        epoch_us(utc_time) AS t0,
        lead(epoch_us(utc_time)) OVER series AS t1,
        reading AS v0,
        lead(reading) OVER series AS v1
    FROM samples
    WINDOW series AS (PARTITION BY building, device, point_name ORDER BY utc_time)
),
grid AS (
    SELECT *, unnest(range((floor(t0 / 9e8)::BIGINT + 1) * 900000000, t1, 900000000)) AS t
    FROM pairs WHERE t1 - t0 <= 7200000000
)
SELECT building, device, point_name, utc_time, reading, false AS interpolated
FROM samples WHERE epoch_us(utc_time) % 900000000 = 0
UNION ALL
SELECT building, device, point_name, make_timestamp(t), v0 + (v1 - v0) * (t - t0) / (t1 - t0), true
FROM grid
