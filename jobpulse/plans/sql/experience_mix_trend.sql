-- Weekly share of each experience level per profession.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT profession_id, dt - CAST(isodow(dt) - 1 AS INTEGER) AS week_start, count(*) AS rows,
       count(*) FILTER (WHERE experience = 'noExperience') / count(*) AS no_experience_share,
       count(*) FILTER (WHERE experience = 'between1And3') / count(*) AS between_1_and_3_share,
       count(*) FILTER (WHERE experience = 'between3And6') / count(*) AS between_3_and_6_share,
       count(*) FILTER (WHERE experience = 'moreThan6') / count(*) AS more_than_6_share
FROM c GROUP BY profession_id, week_start
