-- Every day of the feed for every profession, less the days with a vacancy in city 1, as runs.
WITH days AS (
    SELECT unnest(generate_series((SELECT min(dt) FROM vacancies), (SELECT max(dt) FROM vacancies), INTERVAL 1 DAY))::DATE AS day
), c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.city_id = 1
), missing AS (
    SELECT profession_id, day FROM profession CROSS JOIN days
    EXCEPT SELECT profession_id, dt FROM c
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY profession_id ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT profession_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY profession_id, run
