-- Weekly metrics of every Monday 2024-01-08 .. 2024-12-30 that rows written after the Monday's run change or add.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), s AS (
    SELECT *, dt + CAST(8 - isodow(dt) AS INTEGER) AS run FROM c
), seen AS (
    SELECT 'final' AS report, * FROM s
    UNION ALL
    SELECT 'published', * FROM s WHERE loaded_at < run
), reports AS (
SELECT report, city_id, profession_id, run AS dt,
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
FROM seen
WHERE city_id IS NOT NULL AND run BETWEEN DATE '2024-01-08' AND DATE '2024-12-30'
GROUP BY report, city_id, profession_id, run
HAVING bool_or(coalesce(salary_currency = 'RUR', false))
)
SELECT f.* EXCLUDE (report), CASE WHEN p.dt IS NULL THEN 'insert' ELSE 'update' END AS action,
       p.cnt AS published_cnt, p.avg_salary AS published_avg_salary
FROM (FROM reports WHERE report = 'final') f
LEFT JOIN (FROM reports WHERE report = 'published') p USING (city_id, profession_id, dt)
WHERE p.dt IS NULL OR (f.cnt, f.no_experience_cnt, f.between_1_and_3_cnt, f.between_3_and_6_cnt, f.more_than_6_cnt, f.avg_salary, f.no_experience_avg_salary, f.between_1_and_3_avg_salary, f.between_3_and_6_avg_salary, f.more_than_6_avg_salary, f.flexible_schedule_cnt, f.remote_schedule_cnt, f.full_day_schedule_cnt, f.shift_schedule_cnt, f.fly_in_fly_out_schedule_cnt)
   IS DISTINCT FROM (p.cnt, p.no_experience_cnt, p.between_1_and_3_cnt, p.between_3_and_6_cnt, p.more_than_6_cnt, p.avg_salary, p.no_experience_avg_salary, p.between_1_and_3_avg_salary, p.between_3_and_6_avg_salary, p.more_than_6_avg_salary, p.flexible_schedule_cnt, p.remote_schedule_cnt, p.full_day_schedule_cnt, p.shift_schedule_cnt, p.fly_in_fly_out_schedule_cnt)
