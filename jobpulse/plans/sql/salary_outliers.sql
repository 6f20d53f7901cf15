-- RUR salaries more than ten times above or below their profession's median.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.salary_currency = 'RUR' AND v.salary_from IS NOT NULL AND v.salary_to IS NOT NULL
), vals AS (
    SELECT profession_id, vacancy_id, (salary_from + salary_to) / 2 AS salary FROM c
), med AS (
    SELECT profession_id, quantile_disc(salary, 0.5) AS median_salary FROM vals GROUP BY ALL
)
SELECT vals.vacancy_id, vals.profession_id, vals.salary, med.median_salary,
       vals.salary / med.median_salary AS ratio
FROM vals JOIN med USING (profession_id)
WHERE vals.salary > med.median_salary * 10 OR vals.salary < med.median_salary / 10
