-- One row per skills element with its 1-based position.
SELECT vacancy_id, city_id, dt, CAST(u.pos AS INTEGER) AS position, skills[u.pos] AS name
FROM vacancies, unnest(generate_series(1, len(skills))) AS u(pos)
WHERE skills IS NOT NULL AND len(skills) > 0
