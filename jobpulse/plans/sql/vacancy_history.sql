-- Runs of equal scrapes of each vacancy, with the time from the first scrape of a run to that of the next.
WITH scrapes AS (
    SELECT DISTINCT ON (vacancy_id, loaded_at) *,
           (city_id, profession, salary_currency, salary_from, salary_to, experience, schedule, skills, dt, dt_t) AS state
    FROM vacancies WHERE vacancy_id IS NOT NULL
), starts AS (
    SELECT * FROM scrapes
    WINDOW w AS (PARTITION BY vacancy_id ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT vacancy_id, CAST(row_number() OVER w AS INTEGER) AS version,
       city_id, profession, salary_currency, salary_from, salary_to, experience, schedule, skills, dt, dt_t,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY vacancy_id ORDER BY loaded_at)
