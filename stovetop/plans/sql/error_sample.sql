SELECT CAST(row_number() OVER (ORDER BY record_id, name, cookTime) AS INTEGER) AS rank, record_id, name, cookTime
FROM record_totals WHERE cook_status = 'ERROR'
ORDER BY record_id, name, cookTime LIMIT 100
