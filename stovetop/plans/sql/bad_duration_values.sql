SELECT raw, count(*) FILTER (WHERE "column" = 'cookTime') AS cook_rows, count(*) FILTER (WHERE "column" = 'prepTime') AS prep_rows
FROM record_durations WHERE status = 'ERROR' GROUP BY raw
