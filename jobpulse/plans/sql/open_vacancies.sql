-- Every vacancy on every day from its first publication to its last scrape, counted per profession.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.vacancy_id IS NOT NULL
), spans AS (
    SELECT vacancy_id, profession_id, min(dt) AS first, greatest(min(dt), max(loaded_at)::DATE) AS last
    FROM c GROUP BY vacancy_id, profession_id
), days AS (
    SELECT *, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT profession_id, day, count(*) AS open, count(*) FILTER (WHERE day = first) AS opened,
       count(*) FILTER (WHERE day = last) AS closed
FROM days GROUP BY profession_id, day
