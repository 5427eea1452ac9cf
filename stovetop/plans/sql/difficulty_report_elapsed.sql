SELECT difficulty, count(*) AS recipes,
    sign(sum(elapsed_total)) * CAST((200 * abs(sum(elapsed_total)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_total_cooking_time
FROM (SELECT *, CASE WHEN elapsed_total < 30 THEN 'easy' WHEN elapsed_total <= 60 THEN 'medium' ELSE 'hard' END AS difficulty FROM (
        SELECT r.record_id, c.elapsed_minutes + p.elapsed_minutes AS elapsed_total
        FROM recipe_records r
        JOIN duration_results c ON r.cookTime IS NOT DISTINCT FROM c.raw
        JOIN duration_results p ON r.prepTime IS NOT DISTINCT FROM p.raw))
GROUP BY difficulty
