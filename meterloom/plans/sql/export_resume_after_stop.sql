SELECT folder, file_id, data_rows, count(reading) AS filled
FROM exports LEFT JOIN exported_values USING (folder)
WHERE survives
GROUP BY ALL
