-- Rows the weekly job writes for 2024-06-03: the row counts of both weekly reports.
WITH m AS (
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
    GROUP BY city_id, profession_id
    HAVING bool_or(coalesce(salary_currency = 'RUR', false))
), s AS (
    WITH v AS (
        SELECT *, replace(lower(profession), '-', ' ') AS lower_name
        FROM vacancies
        WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
    ), c AS (
        SELECT v.*, p.profession_id
        FROM v JOIN profession p
          ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    ), m AS (
        SELECT c.city_id, c.profession_id, u.name
        FROM c, unnest(c.skills) AS u(name)
    ), counts AS (
        SELECT city_id, profession_id, name, count(*) AS cnt FROM m GROUP BY city_id, profession_id, name
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY profession_id
                                     ORDER BY cnt DESC, city_id ASC NULLS LAST, name ASC NULLS LAST) AS rn
        FROM counts
    )
    SELECT city_id, profession_id, DATE '2024-06-03' AS dt, name, cnt FROM ranked WHERE rn <= 50
)
SELECT 'metrics' AS table_name, DATE '2024-06-03' AS dt, count(*) AS rows FROM m
UNION ALL
SELECT 'skills', DATE '2024-06-03', count(*) FROM s
