SELECT record_id, total_cook_time, difficulty FROM banded
