SELECT record_id, "column", raw, minutes AS wrapped_minutes,
    CASE WHEN elapsed_status <> 'ERROR' THEN elapsed_minutes END AS elapsed_minutes
FROM record_durations
WHERE status <> elapsed_status OR CAST(minutes AS BIGINT) <> elapsed_minutes
