WITH steps AS (
    SELECT *, lag(reading) OVER (PARTITION BY building, device, point_name ORDER BY utc_time) AS earlier
    FROM samples JOIN standard USING (point_name)
    WHERE point_name IN ('kWh', 'GasFlowTotal_Unscaled', 'WaterFlowTotal', 'water_volume_accumulator')
    QUALIFY earlier IS NOT NULL
)
SELECT
    building, device, point_name, local_date, units,
    sum(CASE WHEN reading < earlier / 2 THEN reading ELSE reading - earlier END) AS consumption,
    count(*) AS step_count,
    count(*) FILTER (reading < earlier / 2) AS resets
FROM steps
GROUP BY ALL
