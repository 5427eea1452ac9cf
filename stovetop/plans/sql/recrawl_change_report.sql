SELECT site, count(*) AS recrawled_urls,
    count(*) FILTER (WHERE cook_values > 1) AS cookTime_changed,
    count(*) FILTER (WHERE prep_values > 1) AS prepTime_changed,
    count(*) FILTER (WHERE image_values > 1) AS image_changed,
    count(*) FILTER (WHERE name_values > 1) AS name_changed
FROM (
    SELECT site, url, count(DISTINCT record_id) AS fetches,
        count(DISTINCT struct_pack(v := cookTime)) AS cook_values,
        count(DISTINCT struct_pack(v := prepTime)) AS prep_values,
        count(DISTINCT struct_pack(v := image)) AS image_values,
        count(DISTINCT struct_pack(v := name)) AS name_values
    FROM recipe_records WHERE url IS NOT NULL GROUP BY site, url)
WHERE fetches > 1
GROUP BY site
