-- Postings of one employer, city and title under several ids, with at most seven days between neighbouring days.
WITH r AS (
    SELECT e.employer_id, v.city_id, replace(lower(v.profession), '-', ' ') AS title, v.dt, v.vacancy_id
    FROM vacancies v JOIN vacancy_employers e USING (vacancy_id)
    WHERE e.employer_id IS NOT NULL AND v.city_id IS NOT NULL AND v.profession IS NOT NULL
), starts AS (
    SELECT *, coalesce(dt - lag(dt) OVER (PARTITION BY employer_id, city_id, title ORDER BY dt) > 7, true) AS starts FROM r
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY employer_id, city_id, title ORDER BY dt ROWS UNBOUNDED PRECEDING) AS run
    FROM starts
)
SELECT employer_id, city_id, title, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT vacancy_id) AS postings, list_sort(list(DISTINCT vacancy_id)) AS vacancy_ids
FROM numbered
GROUP BY employer_id, city_id, title, run
HAVING count(DISTINCT vacancy_id) >= 2
