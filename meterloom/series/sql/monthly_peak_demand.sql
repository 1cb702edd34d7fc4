WITH quarters AS (
    SELECT
        building, device,
        date_trunc('month', local_date)::DATE AS month_start,
        time_bucket(INTERVAL 15 MINUTE, utc_time) AS quarter_start,
        avg(reading) AS demand
    FROM samples WHERE point_name = 'kW' GROUP BY ALL
),
peaks AS (
    SELECT *, max(demand) OVER (PARTITION BY building, device, month_start) AS peak_kw FROM quarters
)
SELECT
    building, device, month_start,
    count(*) AS intervals,
    peak_kw,
    min(quarter_start) FILTER (peak_kw - demand <= 1e-6) AS peak_time,
    avg(demand) AS mean_kw
FROM peaks
GROUP BY ALL
