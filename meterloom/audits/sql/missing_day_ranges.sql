WITH covered AS (
    SELECT building, device, local_date FROM timed_feed
    UNION
    SELECT building, device, local_date FROM usable_rows WHERE utc_time IS NOT NULL
),
uncovered AS (
    SELECT
        building, device,
        unnest(range(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM covered GROUP BY building, device
    EXCEPT
    FROM covered
),
islands AS (
    SELECT
        *,
        local_date - row_number() OVER (PARTITION BY building, device ORDER BY local_date)::INT
            AS island
    FROM uncovered
)
SELECT
    building, device,
    min(local_date) AS start_date,
    max(local_date) AS end_date,
    count(*) AS missing_days
FROM islands
GROUP BY building, device, island
