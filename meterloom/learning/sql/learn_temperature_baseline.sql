WITH loads AS (
    SELECT
        building, device,
        date_trunc('hour', utc_time) AS utc_hour,
        hour(local_time) AS hour_of_day,
        avg(reading) AS kw
    FROM samples WHERE point_name = 'kW' GROUP BY ALL
),
weather AS (
    SELECT building, date_trunc('hour', utc_time) AS utc_hour, avg(reading) AS degrees
    FROM samples WHERE point_name = 'Temperature' GROUP BY ALL
),
centred AS (
    SELECT building, device, kw - avg(kw) OVER alike AS y, degrees - avg(degrees) OVER alike AS x
    FROM loads JOIN weather USING (building, utc_hour)
    WINDOW alike AS (PARTITION BY building, device, hour_of_day)
),
fits AS (
    SELECT
        building, device,
        count(*) AS pairs,
        CASE WHEN sum(x * x) >= 1e-6 THEN regr_slope(y, x) END AS kw_per_degree
    FROM centred GROUP BY building, device
)
SELECT building, device, pairs, kw_per_degree, sqrt(avg((y - kw_per_degree * x) ** 2)) AS rmse
FROM fits JOIN centred USING (building, device)
WHERE pairs >= 48
GROUP BY building, device, pairs, kw_per_degree
