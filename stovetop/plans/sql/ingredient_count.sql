SELECT 'beef' AS keyword, count(*) AS matched
FROM recipe_records
WHERE list_bool_or([contains(lower(l), 'beef') FOR l IN string_split(ingredients, chr(10))])
