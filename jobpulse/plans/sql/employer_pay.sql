-- Each employer's mean pay per profession and the mean pay of the cities its vacancies are in.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.city_id IS NOT NULL AND v.salary_currency = 'RUR' AND v.salary_from IS NOT NULL AND v.salary_to IS NOT NULL
), priced AS (
    SELECT vacancy_id, profession_id, (salary_from + salary_to) / 2 AS salary,
           avg((salary_from + salary_to) / 2) OVER (PARTITION BY city_id, profession_id) AS market
    FROM c
), offers AS (
    SELECT employer_id, profession_id, count(DISTINCT vacancy_id) AS vacancies, avg(salary) AS own, avg(market) AS market
    FROM priced JOIN vacancy_employers USING (vacancy_id)
    WHERE employer_id IS NOT NULL GROUP BY employer_id, profession_id
)
SELECT employer_id, profession_id, employer_name, vacancies,
       round(own::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary,
       round(market::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS market_salary,
       own / nullif(market, 0) AS ratio
FROM offers LEFT JOIN employers USING (employer_id)
