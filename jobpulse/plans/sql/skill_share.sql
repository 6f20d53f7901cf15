-- Share of a profession's matched rows that list a skill.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), vac AS (
    SELECT profession_id, count(*) AS vacancies FROM c GROUP BY ALL
), s AS (
    SELECT profession_id, unnest(list_distinct(list_filter(skills, lambda x: x IS NOT NULL))) AS name FROM c
), w AS (
    SELECT profession_id, name, count(*) AS with_skill FROM s GROUP BY ALL
)
SELECT w.profession_id, w.name, w.with_skill, vac.vacancies, w.with_skill / vac.vacancies AS share
FROM w JOIN vac USING (profession_id)
