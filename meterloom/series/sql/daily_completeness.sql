WITH calendar AS (
    SELECT
        building, device, point_name,
        unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM samples GROUP BY building, device, point_name
)
SELECT
    building, device, point_name, local_date,
    ((
        epoch(timezone('America/Los_Angeles', (local_date + 1)::TIMESTAMP))
        - epoch(timezone('America/Los_Angeles', local_date::TIMESTAMP))
    ) / 3600)::INT AS hours_expected,
    count(DISTINCT date_trunc('hour', utc_time))::INT AS hours_present,
    hours_present / hours_expected AS completeness
FROM calendar LEFT JOIN samples USING (building, device, point_name, local_date)
GROUP BY building, device, point_name, local_date
