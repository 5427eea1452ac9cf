SELECT record_id, "column", raw, status, minutes FROM record_durations
