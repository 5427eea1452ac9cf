SELECT record_id, "column", raw, elapsed_status AS status, elapsed_minutes AS minutes FROM record_durations
