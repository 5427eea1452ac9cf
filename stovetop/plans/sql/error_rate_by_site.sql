SELECT site, count(*) AS recipes,
    count(*) FILTER (WHERE cook_status = 'ERROR') AS cook_errors,
    count(*) FILTER (WHERE prep_status = 'ERROR') AS prep_errors,
    count(*) FILTER (WHERE cook_status = 'ERROR' AND prep_status = 'ERROR') AS both_errors,
    count(*) FILTER (WHERE cook_status = 'ERROR') / count(*) AS cook_error_rate
FROM record_totals GROUP BY site
