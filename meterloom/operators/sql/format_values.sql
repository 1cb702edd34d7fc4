SELECT value_text, count(*) AS source_rows, printf('%.10g', any_value(reading)) AS formatted
FROM parsed
WHERE reading IS NOT NULL
GROUP BY value_text
