SELECT DISTINCT ON (url) url, record_id, site, fetched_at, name, ingredients, image, cookTime, prepTime, recipeYield, datePublished, description
FROM recipe_records WHERE url IS NOT NULL
ORDER BY url, fetched_at DESC, record_id DESC
