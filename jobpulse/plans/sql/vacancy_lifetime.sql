-- Days from first to last scrape per vacancy, summarised per profession and city of its latest scrape.
WITH ids AS (
    SELECT vacancy_id, max(loaded_at) AS last_loaded_at, min(loaded_at) AS first_loaded_at
    FROM vacancies WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id
), latest AS (
    SELECT DISTINCT ON (vacancy_id) vacancy_id, city_id, profession FROM vacancies
    WHERE vacancy_id IS NOT NULL ORDER BY vacancy_id, loaded_at DESC
), v AS (
    SELECT latest.*, replace(lower(latest.profession), '-', ' ') AS lower_name,
           CAST(ids.last_loaded_at AS DATE) - CAST(ids.first_loaded_at AS DATE) AS days
    FROM latest JOIN ids USING (vacancy_id)
), c AS (
    SELECT v.*, p.profession_id FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT profession_id, city_id, count(*) AS vacancies, count(*) FILTER (WHERE days > 0) AS rescraped,
       round(avg(days)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_days, CAST(max(days) AS INTEGER) AS max_days
FROM c GROUP BY profession_id, city_id
