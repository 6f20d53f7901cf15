-- Per city, profession and skill, run date 2024-06-03: mentions with no limit.
WITH v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name
    FROM vacancies
    WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
), c AS (
    SELECT v.*, p.profession_id
    FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT c.city_id, c.profession_id, DATE '2024-06-03' AS dt, u.name, count(*) AS cnt
FROM c, unnest(c.skills) AS u(name)
GROUP BY c.city_id, c.profession_id, u.name
