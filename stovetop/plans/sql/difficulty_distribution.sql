SELECT difficulty, count(*) AS recipes, count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (WHERE cook_status = 'ERROR' OR prep_status = 'ERROR') AS bad_duration_rows
FROM banded GROUP BY difficulty
