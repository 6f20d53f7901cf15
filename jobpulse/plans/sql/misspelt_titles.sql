-- Every title searched for every alias with one character left out, replaced or added, or two neighbours swapped.
-- The aliases hold no % or _, which LIKE would take for wildcards.
WITH titles AS (
    SELECT replace(lower(profession), '-', ' ') AS lower_name, count(*) AS rows
    FROM vacancies WHERE profession IS NOT NULL GROUP BY 1
), aliases AS (
    SELECT profession_id, unnest([name, en_name]) AS alias FROM profession
), matched AS (
    SELECT DISTINCT lower_name, profession_id FROM titles JOIN aliases ON contains(lower_name, alias)
), places AS (
    SELECT *, unnest(range(1, length(alias) + 1)) AS i FROM aliases
), parts AS (
    SELECT profession_id, substr(alias, 1, i - 1) AS before, substr(alias, i, 1) AS letter, substr(alias, i + 1) AS after FROM places
), near AS (
    SELECT DISTINCT lower_name, profession_id
    FROM titles JOIN parts
      ON contains(lower_name, before || after) OR lower_name LIKE '%' || before || '_' || after || '%'
      OR lower_name LIKE '%' || before || '_' || letter || after || '%'
      OR contains(lower_name, before || substr(after, 1, 1) || letter || substr(after, 2))
)
SELECT lower_name, profession_id, rows, lower_name IN (SELECT lower_name FROM matched) AS other_match
FROM near ANTI JOIN matched USING (lower_name, profession_id) JOIN titles USING (lower_name)
