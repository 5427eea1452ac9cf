SELECT record_id, name, "column", raw FROM record_durations WHERE status = 'ERROR'
