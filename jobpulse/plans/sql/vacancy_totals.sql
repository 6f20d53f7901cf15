-- Per city and profession, run date 2024-06-03: vacancy ids and mean salary over all currencies.
WITH v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name
    FROM vacancies
    WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
), c AS (
    SELECT v.*, p.profession_id
    FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT city_id, profession_id, DATE '2024-06-03' AS dt, count(vacancy_id) AS cnt,
       round(avg((salary_from + salary_to) / 2)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary
FROM c GROUP BY city_id, profession_id
