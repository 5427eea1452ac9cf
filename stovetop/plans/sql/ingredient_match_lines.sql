SELECT record_id, line_no, line FROM (
    SELECT record_id, CAST(generate_subscripts(string_split(ingredients, chr(10)), 1) AS INTEGER) AS line_no,
        unnest(string_split(ingredients, chr(10))) AS line
    FROM recipe_records WHERE ingredients IS NOT NULL)
WHERE contains(lower(line), 'beef')
