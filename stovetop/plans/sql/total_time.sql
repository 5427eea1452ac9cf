SELECT record_id, cook_minutes, prep_minutes, total_cook_time FROM record_totals
