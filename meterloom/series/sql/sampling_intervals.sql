WITH steps AS (
    SELECT
        *,
        date_diff(
            'microsecond',
            lag(utc_time) OVER (PARTITION BY building, device, point_name ORDER BY utc_time),
            utc_time
        ) // 1000000 AS step
    FROM samples
),
counted AS (
    SELECT *, count(step) OVER (PARTITION BY building, device, point_name, step) AS frequency FROM steps
)
SELECT
    building, device, point_name,
    count(*) AS samples,
    min(utc_time) AS first_time,
    max(utc_time) AS last_time,
    count(*) FILTER (epoch_us(utc_time) % 900000000 <> 0) AS off_grid,
    first(step ORDER BY frequency DESC, step) AS usual_step,
    max(step) AS max_step
FROM counted
GROUP BY ALL
