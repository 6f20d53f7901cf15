-- Normalised titles that match two or more professions.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), m AS (
    SELECT lower_name, list_sort(list(DISTINCT profession_id)) AS professions FROM c GROUP BY lower_name
), r AS (
    SELECT replace(lower(profession), '-', ' ') AS lower_name, count(*) AS rows FROM vacancies GROUP BY 1
)
SELECT m.lower_name, m.professions, r.rows FROM m JOIN r USING (lower_name) WHERE len(m.professions) >= 2
