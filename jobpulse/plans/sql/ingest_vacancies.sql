-- Rows passing validation: non-NULL id and dt, and salary_from not above salary_to.
SELECT * FROM vacancies
WHERE vacancy_id IS NOT NULL AND dt IS NOT NULL
  AND NOT (salary_from IS NOT NULL AND salary_to IS NOT NULL AND salary_from > salary_to)
