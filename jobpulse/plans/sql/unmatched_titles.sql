-- Normalised titles that match no profession.
WITH v AS (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies WHERE profession IS NOT NULL)
SELECT lower_name, count(*) AS rows, count(DISTINCT vacancy_id) AS ids
FROM v
WHERE NOT EXISTS (
    SELECT 1 FROM profession p
    WHERE coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false))
GROUP BY lower_name
