-- Shared definitions for the reference queries (DuckDB).
-- raw_durations: every duration text of the records, with its column.
-- parsed_durations: each distinct text parsed by the duration rule, exactly,
--   in 128-bit integer units of 1e-18 seconds.
raw_durations AS (
    SELECT record_id, name, 'cookTime' AS "column", cookTime AS raw FROM recipe_records
    UNION ALL
    SELECT record_id, name, 'prepTime' AS "column", prepTime AS raw FROM recipe_records
),
duration_parts AS (
    SELECT raw,
        regexp_full_match(coalesce(raw, ''), '([+-])?P(?:([0-9]+(?:[.,][0-9]+)?)Y)?(?:([0-9]+(?:[.,][0-9]+)?)M)?(?:([0-9]+)(?:[.,]([0-9]+))?W)?(?:([0-9]+)(?:[.,]([0-9]+))?D)?(?:T(?:([0-9]+)(?:[.,]([0-9]+))?H)?(?:([0-9]+)(?:[.,]([0-9]+))?M)?(?:([0-9]+)(?:[.,]([0-9]+))?S)?)?')
            AND raw NOT IN ('P', '+P', '-P') AS matched,
        regexp_extract(raw, '^([+-])?P(?:([0-9]+(?:[.,][0-9]+)?)Y)?(?:([0-9]+(?:[.,][0-9]+)?)M)?(?:([0-9]+)(?:[.,]([0-9]+))?W)?(?:([0-9]+)(?:[.,]([0-9]+))?D)?(?:T(?:([0-9]+)(?:[.,]([0-9]+))?H)?(?:([0-9]+)(?:[.,]([0-9]+))?M)?(?:([0-9]+)(?:[.,]([0-9]+))?S)?)?\z',
            ['sign', 'y', 'mo', 'wi', 'wf', 'di', 'df', 'hi', 'hf', 'mi', 'mf', 'si', 'sf']) AS g
    FROM (SELECT DISTINCT raw FROM raw_durations)
),
duration_numbers AS (
    SELECT raw, matched, g.sign = '-' AS neg,
        regexp_full_match(coalesce(g.y, '') || coalesce(g.mo, ''), '[0.,]*') AS no_calendar,
        [TRY_CAST(nullif(g.wi, '') AS HUGEINT), TRY_CAST(nullif(g.di, '') AS HUGEINT), TRY_CAST(nullif(g.hi, '') AS HUGEINT),
         TRY_CAST(nullif(g.mi, '') AS HUGEINT), TRY_CAST(nullif(g.si, '') AS HUGEINT)] AS ints,
        [g.wi, g.di, g.hi, g.mi, g.si] AS int_texts,
        [CAST(rpad(left(coalesce(g.wf, ''), 18), 18, '0') AS HUGEINT), CAST(rpad(left(coalesce(g.df, ''), 18), 18, '0') AS HUGEINT),
         CAST(rpad(left(coalesce(g.hf, ''), 18), 18, '0') AS HUGEINT), CAST(rpad(left(coalesce(g.mf, ''), 18), 18, '0') AS HUGEINT),
         CAST(rpad(left(coalesce(g.sf, ''), 18), 18, '0') AS HUGEINT)] AS fracs
    FROM duration_parts
),
duration_totals AS (
    SELECT raw, matched, neg, no_calendar,
        list_bool_or([int_texts[i] <> '' AND (ints[i] IS NULL OR ints[i] * [604800, 86400, 3600, 60, 1][i] >= 86400000000000)
                      FOR i IN range(1, 6)]) AS part_too_big,
        list_sum([CASE WHEN coalesce(ints[i], 0) * [604800, 86400, 3600, 60, 1][i] >= 86400000000000 THEN 0
                       ELSE coalesce(ints[i], 0) * [604800, 86400, 3600, 60, 1][i] * CAST(1000000000000000000 AS HUGEINT) END
                  + fracs[i] * [604800, 86400, 3600, 60, 1][i] FOR i IN range(1, 6)]) AS units
    FROM duration_numbers
),
parsed_durations AS (
    SELECT raw,
        matched AND NOT coalesce(part_too_big, false) AND units < CAST(86400000000000 AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) AS ok,
        no_calendar,
        CASE WHEN neg THEN -CAST((units + CAST(999999999999999999 AS HUGEINT)) // CAST(1000000000000000000 AS HUGEINT) AS BIGINT)
             ELSE CAST(units // CAST(1000000000000000000 AS HUGEINT) AS BIGINT) END AS floor_seconds
    FROM duration_totals
),
duration_results AS (
    SELECT raw,
        CASE WHEN ok THEN 'SUCCESS' ELSE 'ERROR' END AS status,
        CAST(CASE WHEN ok THEN (((floor_seconds % 86400) + 86400) % 86400) // 60 ELSE 0 END AS INTEGER) AS minutes,
        CASE WHEN ok AND no_calendar THEN 'SUCCESS' ELSE 'ERROR' END AS elapsed_status,
        CAST(CASE WHEN ok AND no_calendar THEN (floor_seconds - (((floor_seconds % 60) + 60) % 60)) // 60 ELSE 0 END AS BIGINT) AS elapsed_minutes
    FROM parsed_durations
),
record_durations AS (
    SELECT d.record_id, d.name, d."column", d.raw, p.status, p.minutes, p.elapsed_status, p.elapsed_minutes
    FROM raw_durations d JOIN duration_results p ON d.raw IS NOT DISTINCT FROM p.raw
),
record_totals AS (
    SELECT r.*, c.status AS cook_status, c.minutes AS cook_minutes, p.status AS prep_status, p.minutes AS prep_minutes,
        CAST(c.minutes + p.minutes AS INTEGER) AS total_cook_time,
        c.elapsed_minutes + p.elapsed_minutes AS elapsed_total
    FROM (SELECT *, row_number() OVER () AS row_key FROM recipe_records) r
    JOIN duration_results c ON r.cookTime IS NOT DISTINCT FROM c.raw
    JOIN duration_results p ON r.prepTime IS NOT DISTINCT FROM p.raw
),
banded AS (
    SELECT *, CASE WHEN total_cook_time < 30 THEN 'easy' WHEN total_cook_time <= 60 THEN 'medium' WHEN total_cook_time > 60 THEN 'hard' END AS difficulty
    FROM record_totals
)
