WITH gaps AS (
    SELECT
        building, device, point_name,
        lag(utc_time) OVER (PARTITION BY building, device, point_name ORDER BY utc_time) AS gap_start,
        utc_time AS gap_end
    FROM samples
    QUALIFY gap_end > gap_start + INTERVAL 60 MINUTE
)
SELECT
    gaps.*,
    date_diff('microsecond', gap_start, gap_end) // 60000000 AS gap_minutes,
    count(DISTINCT offer.utc_time) AS fill_times,
    count(DISTINCT offer.file_id) AS fill_files
FROM gaps LEFT JOIN file_samples AS offer
    ON offer.building = gaps.building AND offer.device = gaps.device
    AND offer.point_name = gaps.point_name AND utc_time > gap_start AND utc_time < gap_end
GROUP BY ALL
