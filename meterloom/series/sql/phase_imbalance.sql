WITH phases AS (
    SELECT
        building, device, local_date,
        greatest(max(reading) - avg(reading), avg(reading) - min(reading)) / avg(reading) AS imbalance
    FROM samples
    WHERE point_name IN ('Current_A', 'Current_B', 'Current_C')
    GROUP BY building, device, local_date, utc_time
    HAVING count(*) = 3 AND avg(reading) > 0
)
SELECT
    building, device, local_date,
    count(*) AS instants,
    avg(imbalance) AS mean_imbalance,
    max(imbalance) AS max_imbalance
FROM phases
GROUP BY ALL
