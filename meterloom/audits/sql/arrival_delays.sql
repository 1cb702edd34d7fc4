SELECT
    building,
    device,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 1) AS within_hour,
    count(*) FILTER (delay > 1 AND delay <= 24) AS within_day,
    count(*) FILTER (delay > 24) AS later,
    max(delay) AS max_delay_hours
FROM (SELECT *, date_diff('microsecond', utc_time, received_at) / 3.6e9 AS delay FROM timed_feed)
GROUP BY building, device
