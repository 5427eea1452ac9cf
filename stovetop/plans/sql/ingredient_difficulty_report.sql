SELECT difficulty,
    CAST((200 * sum(total_cook_time) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_total_cooking_time
FROM banded
WHERE list_bool_or([contains(lower(l), 'beef') FOR l IN string_split(ingredients, chr(10))])
GROUP BY difficulty
