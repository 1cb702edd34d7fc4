WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS covered
    FROM exports
),
islands AS (
    SELECT *, covered - dense_rank() OVER (PARTITION BY building, device ORDER BY covered)::INT AS island
    FROM days
),
stretches AS (
    SELECT
        building, device,
        min(covered) AS start_date,
        max(covered) AS end_date,
        count(DISTINCT file_id) AS exports
    FROM islands GROUP BY building, device, island
)
SELECT
    *,
    (lead(start_date) OVER (PARTITION BY building, device ORDER BY start_date) - end_date - 1)::INT
        AS days_to_next
FROM stretches
