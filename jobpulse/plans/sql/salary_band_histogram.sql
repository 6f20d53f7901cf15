-- Counts of RUR salary midpoints per profession in bands of 50,000.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.salary_currency = 'RUR' AND v.salary_from IS NOT NULL AND v.salary_to IS NOT NULL
), vals AS (
    SELECT profession_id, vacancy_id, (salary_from + salary_to) / 2 AS salary FROM c
)
SELECT profession_id, CAST(floor(salary / 50000) * 50000 AS BIGINT) AS band_start, count(*) AS rows
FROM vals GROUP BY ALL
