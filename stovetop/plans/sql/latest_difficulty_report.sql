SELECT difficulty, count(*) AS recipes,
    CAST((200 * sum(total_cook_time) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_total_cooking_time
FROM (SELECT DISTINCT ON (url) * FROM banded WHERE url IS NOT NULL ORDER BY url, fetched_at DESC, record_id DESC)
GROUP BY difficulty
