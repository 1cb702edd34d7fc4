WITH cells AS (
    SELECT
        *,
        try_cast(regexp_extract(
            trim(replace(cell, ',', ''), ' '),
            '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$'
        ) AS DOUBLE) AS number,
        count(cell) OVER whole_column = count(number) OVER whole_column AS converted
    FROM (SELECT *, row_number() OVER () AS serial FROM cleaned)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (building, device, time_text, point_name, value_text))
    WINDOW whole_column AS (PARTITION BY file_id, name)
)
SELECT
    file_id,
    row_no,
    any_value(cell) FILTER (name = 'building' AND NOT converted) AS building,
    any_value(number) FILTER (name = 'building' AND converted) AS building_number,
    any_value(cell) FILTER (name = 'device' AND NOT converted) AS device,
    any_value(number) FILTER (name = 'device' AND converted) AS device_number,
    any_value(cell) FILTER (name = 'time_text' AND NOT converted) AS time_text,
    any_value(number) FILTER (name = 'time_text' AND converted) AS time_number,
    any_value(cell) FILTER (name = 'point_name' AND NOT converted) AS point_name,
    any_value(number) FILTER (name = 'point_name' AND converted) AS point_number,
    any_value(cell) FILTER (name = 'value_text' AND NOT converted) AS value_text,
    any_value(number) FILTER (name = 'value_text' AND converted) AS value_number
FROM cells
GROUP BY serial, file_id, row_no
