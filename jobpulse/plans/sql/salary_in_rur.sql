-- Salary midpoint converted to roubles at the latest rate on or before the publication day.
WITH r AS (
    SELECT DISTINCT currency, rate_date, rate / nominal AS rate_to_rur FROM currency_rates
), j AS (
    SELECT v.vacancy_id, v.dt, v.salary_currency, (v.salary_from + v.salary_to) / 2 AS salary,
           CASE WHEN v.salary_currency = 'RUR' THEN 1.0 ELSE
             (SELECT arg_max(r.rate_to_rur, r.rate_date) FROM r
              WHERE r.currency = v.salary_currency AND r.rate_date <= v.dt) END AS rate_to_rur
    FROM vacancies v
)
SELECT vacancy_id, dt, salary_currency, salary, rate_to_rur, salary * rate_to_rur AS salary_rur FROM j
