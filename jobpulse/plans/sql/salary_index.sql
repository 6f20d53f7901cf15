-- Mean pay per city and experience, weighted by the rows of January 2024, over the cells shared with that month.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.city_id IS NOT NULL AND v.experience IS NOT NULL AND v.salary_currency = 'RUR'
      AND v.salary_from IS NOT NULL AND v.salary_to IS NOT NULL
), cells AS (
    SELECT profession_id, city_id, experience, CAST(date_trunc('month', dt) AS DATE) AS month,
           count(*) AS n, avg((salary_from + salary_to) / 2) AS mean
    FROM c GROUP BY ALL
)
SELECT profession_id, m.month, count(*) AS cells, 100 * sum(b.n * m.mean) / nullif(sum(b.n * b.mean), 0) AS salary_index
FROM cells m JOIN cells b USING (profession_id, city_id, experience)
WHERE b.month = DATE '2024-01-01'
GROUP BY profession_id, m.month
