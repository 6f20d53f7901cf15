-- The backfilled metrics of the professions with an alias not written like a normalised title, with their aliases repaired.
WITH written AS (
    SELECT *, replace(lower(name), '-', ' ') AS new_name, replace(lower(en_name), '-', ' ') AS new_en_name FROM profession
), repaired AS (
    SELECT profession_id, new_name AS name, new_en_name AS en_name FROM written
    WHERE name IS DISTINCT FROM new_name OR en_name IS DISTINCT FROM new_en_name
), v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name
    FROM vacancies
    WHERE dt_t IS NOT NULL
), c AS (
    SELECT v.*, p.profession_id
    FROM v JOIN repaired p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
)
SELECT city_id, profession_id, dt_t AS dt,
       count(vacancy_id) AS cnt,
       nullif(count(*) FILTER (WHERE experience = 'noExperience'), 0) AS no_experience_cnt,
       nullif(count(*) FILTER (WHERE experience = 'between1And3'), 0) AS between_1_and_3_cnt,
       nullif(count(*) FILTER (WHERE experience = 'between3And6'), 0) AS between_3_and_6_cnt,
       nullif(count(*) FILTER (WHERE experience = 'moreThan6'), 0) AS more_than_6_cnt,
       round(avg((salary_from + salary_to) / 2)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE salary_currency = 'RUR' AND experience = 'noExperience')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS no_experience_avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE salary_currency = 'RUR' AND experience = 'between1And3')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS between_1_and_3_avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE salary_currency = 'RUR' AND experience = 'between3And6')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS between_3_and_6_avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE salary_currency = 'RUR' AND experience = 'moreThan6')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS more_than_6_avg_salary,
       nullif(count(*) FILTER (WHERE schedule = 'flexible'), 0) AS flexible_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'remote'), 0) AS remote_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'fullDay'), 0) AS full_day_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'shift'), 0) AS shift_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'flyInFlyOut'), 0) AS fly_in_fly_out_schedule_cnt
FROM c
WHERE city_id IS NOT NULL
GROUP BY city_id, profession_id, dt_t
HAVING bool_or(coalesce(salary_currency = 'RUR', false))
