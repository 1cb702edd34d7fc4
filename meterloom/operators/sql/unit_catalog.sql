WITH edits AS (
    SELECT point_name, arg_max(units, override_id) AS edited
    FROM unit_overrides
    WHERE point_name IS NOT NULL AND units IS NOT NULL
    GROUP BY point_name
)
SELECT
    point_name,
    coalesce(edited, standard.units) AS units,
    CASE
        WHEN edited IS NULL THEN 'standard' WHEN standard.units IS NULL THEN 'added' ELSE 'changed'
    END AS origin
FROM standard FULL JOIN edits USING (point_name)
