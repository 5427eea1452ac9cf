SELECT name, cookTime, struct_pack(transform_status := cook_status, value := cook_minutes) AS cookTimeProcessed
FROM record_totals WHERE cook_status = 'ERROR'
