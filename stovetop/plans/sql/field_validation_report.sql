SELECT field, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
    count(*) FILTER (WHERE blank) AS blanks,
    count(*) FILTER (WHERE value IS NOT NULL AND NOT blank
        AND ((field = 'cookTime' AND cook_status = 'ERROR') OR (field = 'prepTime' AND prep_status = 'ERROR'))) AS invalid
FROM (
    SELECT f.field, v.value, v.cook_status, v.prep_status,
        regexp_full_match(v.value, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS blank
    FROM (VALUES ('name'), ('ingredients'), ('url'), ('image'), ('cookTime'), ('prepTime'), ('recipeYield'), ('datePublished'), ('description')) f(field)
    JOIN LATERAL (
        SELECT cook_status, prep_status,
            CASE f.field WHEN 'name' THEN name WHEN 'ingredients' THEN ingredients WHEN 'url' THEN url WHEN 'image' THEN image
                WHEN 'cookTime' THEN cookTime WHEN 'prepTime' THEN prepTime WHEN 'recipeYield' THEN recipeYield
                WHEN 'datePublished' THEN datePublished ELSE description END AS value
        FROM record_totals) v ON true)
GROUP BY field
