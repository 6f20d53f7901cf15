-- Average RUR salary of matched rows per profession and listed skill.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.salary_currency = 'RUR' AND v.salary_from IS NOT NULL AND v.salary_to IS NOT NULL
), e AS (
    SELECT profession_id, (salary_from + salary_to) / 2 AS salary,
           unnest(list_distinct(list_filter(skills, lambda x: x IS NOT NULL))) AS name
    FROM c
)
SELECT profession_id, name, count(*) AS vacancies,
       round(avg(salary)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary
FROM e GROUP BY ALL
