SELECT building, device, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM meter_feed
WHERE building IS NOT NULL AND device IS NOT NULL
GROUP BY building, device
QUALIFY 100 * estimated_rows >= total_rows
