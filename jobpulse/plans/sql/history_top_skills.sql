-- Each profession's 50 most mentioned (city, report date, skill) triples over all history.
WITH v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name
    FROM vacancies
    WHERE dt_t IS NOT NULL
), c AS (
    SELECT v.*, p.profession_id
    FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), m AS (
    SELECT c.city_id, c.profession_id, c.dt_t AS dt, u.name
    FROM c, unnest(c.skills) AS u(name)
), counts AS (
    SELECT city_id, profession_id, dt, name, count(*) AS cnt FROM m GROUP BY city_id, profession_id, dt, name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profession_id
                                 ORDER BY cnt DESC, city_id ASC NULLS LAST, dt ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM counts
)
SELECT city_id, profession_id, dt, name, cnt FROM ranked WHERE rn <= 50
