-- Ten most mentioned skills per city and profession, ties kept.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.city_id IS NOT NULL
), m AS (
    SELECT city_id, profession_id, u.name, count(*) AS mentions
    FROM c, unnest(c.skills) AS u(name) WHERE u.name IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY city_id, profession_id ORDER BY mentions DESC) AS INTEGER) AS rank FROM m
)
SELECT city_id, profession_id, name, mentions, rank FROM r WHERE rank <= 10
