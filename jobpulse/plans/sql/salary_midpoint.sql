-- Salary midpoint of every row.
SELECT vacancy_id, salary_currency, salary_from, salary_to, (salary_from + salary_to) / 2 AS salary FROM vacancies
