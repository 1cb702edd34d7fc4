SELECT
    building, device, point_name, utc_time, reading,
    avg(reading) OVER history AS history_mean,
    stddev_samp(reading) OVER history AS history_sd,
    (reading - history_mean) / history_sd AS score
FROM samples
WINDOW history AS (
    PARTITION BY building, device, point_name ORDER BY utc_time
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY count(*) OVER history >= 12 AND history_sd > 0.0001 AND abs(score) > 5.000001
