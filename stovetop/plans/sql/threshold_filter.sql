SELECT record_id, total_cook_time FROM record_totals WHERE total_cook_time > 20
