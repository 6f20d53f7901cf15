-- Row counts for every subset of (profession_id, experience, schedule).
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT CAST(grouping(profession_id, experience, schedule) AS INTEGER) AS gid,
       profession_id, experience, schedule, count(*) AS rows
FROM c GROUP BY CUBE (profession_id, experience, schedule)
