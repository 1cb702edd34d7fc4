SELECT wall_time, count(*) AS source_rows, status, utc_time, time_label
FROM meter_feed JOIN clock USING (wall_time)
GROUP BY ALL
