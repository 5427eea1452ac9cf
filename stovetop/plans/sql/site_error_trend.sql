SELECT site, strftime(timezone('UTC', fetched_at), '%Y-%m') AS fetch_month, count(*) AS recipes,
    count(*) FILTER (WHERE cook_status = 'ERROR') AS cook_errors,
    count(*) FILTER (WHERE prep_status = 'ERROR') AS prep_errors,
    count(*) FILTER (WHERE cook_status = 'ERROR' OR prep_status = 'ERROR') AS any_errors,
    count(*) FILTER (WHERE cook_status = 'ERROR' OR prep_status = 'ERROR') / count(*) AS error_rate
FROM record_totals GROUP BY ALL
