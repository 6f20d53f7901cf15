-- Four-week rolling counts and RUR salary at every Monday 2024-01-08 .. 2024-12-30.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.city_id IS NOT NULL
), m AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)) AS DATE) AS m
)
SELECT c.city_id, c.profession_id, m.m AS dt, count(c.vacancy_id) AS cnt, count(*) AS rows,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE salary_currency = 'RUR')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_rur_salary
FROM c JOIN m ON c.dt BETWEEN m.m - 28 AND m.m - 1
GROUP BY c.city_id, c.profession_id, m.m
