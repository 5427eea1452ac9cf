SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, difficulty, count(*) AS recipes,
    CAST((200 * sum(total_cook_time) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_total_cooking_time
FROM banded GROUP BY ALL
