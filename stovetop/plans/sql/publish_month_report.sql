SELECT CASE WHEN regexp_full_match(coalesce(datePublished, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND strftime(TRY_STRPTIME(datePublished, '%Y-%m-%d'), '%Y-%m-%d') = datePublished
            THEN left(datePublished, 7) END AS month,
    difficulty, count(*) AS recipes,
    CAST((200 * sum(total_cook_time) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_total_cooking_time
FROM banded GROUP BY ALL
