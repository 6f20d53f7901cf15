-- Latest row per vacancy id with its first load time and number of rows.
WITH latest AS (
    SELECT DISTINCT ON (vacancy_id) * FROM vacancies WHERE vacancy_id IS NOT NULL
    ORDER BY vacancy_id, loaded_at DESC
), agg AS (
    SELECT vacancy_id, min(loaded_at) AS first_loaded_at, count(*) AS versions
    FROM vacancies WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id
)
SELECT latest.*, agg.first_loaded_at, agg.versions FROM latest JOIN agg USING (vacancy_id)
