-- The Monday on or before the first day on which a profession's vacancies list each canonical skill.
WITH c AS (
    SELECT v.dt, p.profession_id, unnest(v.skills) AS raw
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT profession_id, lower(trim(raw)) AS skill, CAST(date_trunc('week', min(dt)) AS DATE) AS first_week
FROM c WHERE trim(raw) <> '' GROUP BY ALL
