-- Each profession's 50 most mentioned (city, skill) pairs, run date 2024-06-03.
WITH v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name
    FROM vacancies
    WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
), c AS (
    SELECT v.*, p.profession_id
    FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), m AS (
    SELECT c.city_id, c.profession_id, u.name
    FROM c, unnest(c.skills) AS u(name)
), counts AS (
    SELECT city_id, profession_id, name, count(*) AS cnt FROM m GROUP BY city_id, profession_id, name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profession_id
                                 ORDER BY cnt DESC, city_id ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM counts
)
SELECT city_id, profession_id, DATE '2024-06-03' AS dt, name, cnt FROM ranked WHERE rn <= 50
