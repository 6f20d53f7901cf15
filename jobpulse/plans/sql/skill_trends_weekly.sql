-- Weekly mentions per profession and skill with share and previous week.
WITH c AS (
    SELECT *, dt - CAST(isodow(dt) - 1 AS INTEGER) AS week_start FROM (SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false))
), vac AS (
    SELECT profession_id, week_start, count(*) AS vacancies FROM c GROUP BY ALL
), m AS (
    SELECT profession_id, week_start, u.name, count(*) AS mentions
    FROM c, unnest(c.skills) AS u(name) WHERE u.name IS NOT NULL GROUP BY ALL
)
SELECT m.profession_id, m.week_start, m.name, m.mentions, vac.vacancies,
       m.mentions / vac.vacancies AS share, p.mentions AS prev_mentions
FROM m JOIN vac USING (profession_id, week_start)
LEFT JOIN m p ON p.profession_id = m.profession_id AND p.name = m.name AND p.week_start = m.week_start - 7
