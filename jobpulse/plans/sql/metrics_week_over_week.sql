-- Each weekly-series row with the same city and profession one week earlier.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), s AS (
    SELECT city_id, profession_id, dt + CAST(8 - isodow(dt) AS INTEGER) AS run,
           vacancy_id, salary_from, salary_to, salary_currency FROM c
), w AS (
    SELECT city_id, profession_id, run AS dt, count(vacancy_id) AS cnt,
           round(avg((salary_from + salary_to) / 2)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary
    FROM s
    WHERE city_id IS NOT NULL AND run BETWEEN DATE '2024-01-08' AND DATE '2024-12-30'
    GROUP BY city_id, profession_id, run
    HAVING bool_or(coalesce(salary_currency = 'RUR', false))
)
SELECT a.city_id, a.profession_id, a.dt, a.cnt, b.cnt AS prev_cnt, a.cnt - b.cnt AS cnt_change,
       a.avg_salary, b.avg_salary AS prev_avg_salary,
       CASE WHEN b.avg_salary <> 0 THEN
         round(((a.avg_salary - b.avg_salary) / b.avg_salary * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE END
         AS avg_salary_change_pct
FROM w a LEFT JOIN w b
  ON a.city_id = b.city_id AND a.profession_id = b.profession_id AND b.dt = a.dt - 7
