-- Mentions per profession, publication day and skill over the whole feed.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT c.profession_id, c.dt, u.name, count(*) AS mentions
FROM c, unnest(c.skills) AS u(name) WHERE u.name IS NOT NULL
GROUP BY ALL
