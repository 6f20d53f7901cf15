-- Dense rank of professions by vacancy count within each city, run date 2024-06-03.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02' AND v.city_id IS NOT NULL
), g AS (
    SELECT city_id, profession_id, count(vacancy_id) AS cnt FROM c GROUP BY city_id, profession_id
)
SELECT city_id, profession_id, DATE '2024-06-03' AS dt, cnt,
       CAST(dense_rank() OVER (PARTITION BY city_id ORDER BY cnt DESC) AS INTEGER) AS rank
FROM g
