-- Canonical skill names (trimmed, lower case) with mentions and raw spellings.
WITH e AS (
    SELECT u.raw, lower(trim(u.raw)) AS canonical FROM vacancies, unnest(skills) AS u(raw)
)
SELECT canonical, count(*) AS mentions, list_sort(list(DISTINCT raw)) AS variants,
       CAST(count(DISTINCT raw) AS INTEGER) AS variant_count
FROM e WHERE raw IS NOT NULL AND trim(raw) <> '' GROUP BY canonical
