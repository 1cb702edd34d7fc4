WITH steps AS (
    SELECT
        building, device, local_date,
        power.reading AS kw,
        energy.reading AS kwh,
        lag(energy.reading) OVER meter AS earlier_kwh,
        date_diff('microsecond', lag(utc_time) OVER meter, utc_time) / 3.6e9 AS elapsed
    FROM samples AS power JOIN samples AS energy USING (building, device, utc_time, local_date)
    WHERE power.point_name = 'kW' AND energy.point_name = 'kWh'
    WINDOW meter AS (PARTITION BY building, device ORDER BY utc_time)
)
SELECT
    building, device, local_date,
    count(*) AS intervals,
    sum(kwh - earlier_kwh) AS metered_kwh,
    sum(kw * elapsed) AS integrated_kwh,
    CASE WHEN metered_kwh > 0.001 THEN integrated_kwh / metered_kwh END AS ratio
FROM steps
WHERE elapsed <= 0.5 AND kwh >= earlier_kwh / 2
GROUP BY building, device, local_date
