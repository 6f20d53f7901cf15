-- City ids of vacancies missing from the city dictionary.
SELECT city_id, count(*) AS rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM vacancies WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM areas)
GROUP BY city_id
