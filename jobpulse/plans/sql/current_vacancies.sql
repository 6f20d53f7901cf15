-- Latest row per vacancy id (ties on loaded_at do not occur between differing rows here).
SELECT DISTINCT ON (vacancy_id) * FROM vacancies WHERE vacancy_id IS NOT NULL
ORDER BY vacancy_id, loaded_at DESC
