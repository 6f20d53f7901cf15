-- Per city and profession, run date 2024-06-03: row counts per experience level.
WITH v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name
    FROM vacancies
    WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
), c AS (
    SELECT v.*, p.profession_id
    FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT city_id, profession_id, DATE '2024-06-03' AS dt,
       nullif(count(*) FILTER (WHERE experience = 'noExperience'), 0) AS no_experience_cnt,
       nullif(count(*) FILTER (WHERE experience = 'between1And3'), 0) AS between_1_and_3_cnt,
       nullif(count(*) FILTER (WHERE experience = 'between3And6'), 0) AS between_3_and_6_cnt,
       nullif(count(*) FILTER (WHERE experience = 'moreThan6'), 0) AS more_than_6_cnt
FROM c GROUP BY city_id, profession_id
