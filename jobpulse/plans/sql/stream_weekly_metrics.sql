-- Weekly metrics per publication week, counting only rows written before Monday + 10 of their week.
WITH v AS (
    SELECT *, replace(lower(profession), '-', ' ') AS lower_name,
           dt - CAST(isodow(dt) - 1 AS INTEGER) AS week_start
    FROM vacancies
), k AS (
    SELECT * FROM v WHERE loaded_at < CAST(week_start + 10 AS TIMESTAMP)
), c AS (
    SELECT k.*, p.profession_id
    FROM k JOIN profession p
      ON coalesce(contains(k.lower_name, p.name), false) OR coalesce(contains(k.lower_name, p.en_name), false)
)
SELECT city_id, profession_id, week_start + 7 AS dt,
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
GROUP BY city_id, profession_id, week_start
HAVING bool_or(coalesce(salary_currency = 'RUR', false))
