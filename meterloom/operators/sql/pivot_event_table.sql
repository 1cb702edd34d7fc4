WITH hours AS (
    SELECT
        *,
        date_trunc('hour', ts) AS wall_hour,
        list_filter(
            [wall_hour + INTERVAL 7 HOUR, wall_hour + INTERVAL 8 HOUR],
            lambda t: timezone('America/Los_Angeles', timezone('UTC', t)) = date_trunc('hour', ts)
        ) AS fitting
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
        AND event_type IN ('click', 'error', 'purchase', 'signup', 'view')
)
SELECT
    user_id,
    wall_hour,
    CASE WHEN len(fitting) = 1 THEN fitting[1] + INTERVAL 15 MINUTE END AS utc_time,
    avg(value) FILTER (event_type = 'click') AS mean_click,
    avg(value) FILTER (event_type = 'error') AS mean_error,
    avg(value) FILTER (event_type = 'purchase') AS mean_purchase,
    avg(value) FILTER (event_type = 'signup') AS mean_signup,
    avg(value) FILTER (event_type = 'view') AS mean_view
FROM hours
GROUP BY ALL
