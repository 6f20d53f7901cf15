-- Distinct vacancy ids and rows per city and publication week.
SELECT city_id, dt - CAST(isodow(dt) - 1 AS INTEGER) AS week_start,
       count(DISTINCT vacancy_id) AS ids, count(*) AS rows
FROM vacancies GROUP BY ALL
