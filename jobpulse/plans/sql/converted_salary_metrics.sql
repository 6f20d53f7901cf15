-- Weekly rouble salary statistics per city and profession with every currency converted.
WITH r AS (
    SELECT DISTINCT currency, rate_date, rate / nominal AS rate_to_rur FROM currency_rates
), c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.city_id IS NOT NULL
), j AS (
    SELECT c.city_id, c.profession_id, c.dt - CAST(isodow(c.dt) - 1 AS INTEGER) AS week_start,
           (c.salary_from + c.salary_to) / 2 *
           CASE WHEN c.salary_currency = 'RUR' THEN 1.0 ELSE
             (SELECT arg_max(r.rate_to_rur, r.rate_date) FROM r
              WHERE r.currency = c.salary_currency AND r.rate_date <= c.dt) END AS salary_rur
    FROM c
)
SELECT city_id, profession_id, week_start, count(*) AS rows,
       round(avg(salary_rur)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary_rur,
       min(salary_rur) AS min_salary_rur, max(salary_rur) AS max_salary_rur
FROM j WHERE salary_rur IS NOT NULL GROUP BY ALL
