SELECT DISTINCT ON (record_id) record_id, site, fetched_at, name, ingredients, url, image, cookTime, prepTime, recipeYield, datePublished, description
FROM recipe_records
