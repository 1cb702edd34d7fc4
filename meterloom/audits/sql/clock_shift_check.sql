WITH shifted AS (
    SELECT *, unnest(generate_series(-60, 60, 15))::INT AS shift_minutes FROM file_samples
),
tallies AS (
    SELECT
        file_id, feed.building, feed.device, shift_minutes,
        count(*) AS pairs,
        count(*) FILTER (abs(shifted.reading - feed.reading) <= 1e-6 + 1e-6 * abs(feed.reading)) AS agreeing
    FROM shifted JOIN samples AS feed
        ON feed.building = shifted.building AND feed.device = shifted.device
        AND feed.point_name = shifted.point_name
        AND feed.utc_time = shifted.utc_time + to_minutes(shift_minutes)
    GROUP BY ALL
)
FROM tallies
WHERE agreeing > 0
QUALIFY row_number() OVER (
    PARTITION BY file_id, building, device ORDER BY agreeing DESC, abs(shift_minutes), shift_minutes
) = 1
