-- Rows failing validation with the first reason that applies.
SELECT * FROM (
    SELECT *, CASE WHEN vacancy_id IS NULL THEN 'null_vacancy_id'
                   WHEN dt IS NULL THEN 'null_dt'
                   WHEN salary_from IS NOT NULL AND salary_to IS NOT NULL AND salary_from > salary_to
                        THEN 'salary_from_above_salary_to' END AS reason
    FROM vacancies) WHERE reason IS NOT NULL
