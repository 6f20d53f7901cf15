-- Counts and RUR salary per profession at region, country and total level.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), j AS (
    SELECT c.*, a.country, a.region_id FROM c JOIN areas a ON c.city_id = a.city_id
)
SELECT CASE WHEN grouping(region_id) = 0 THEN 'region' WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS level,
       country, region_id, profession_id, count(vacancy_id) AS cnt, count(*) AS rows,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE salary_currency = 'RUR')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_rur_salary
FROM j
GROUP BY GROUPING SETS ((country, region_id, profession_id), (country, profession_id), (profession_id))
