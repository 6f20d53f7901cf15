-- Per city and profession, run date 2024-06-03: mean RUR salary per experience level.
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
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE experience = 'noExperience')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS no_experience_avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE experience = 'between1And3')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS between_1_and_3_avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE experience = 'between3And6')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS between_3_and_6_avg_salary,
       round(avg((salary_from + salary_to) / 2) FILTER (WHERE experience = 'moreThan6')::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS more_than_6_avg_salary
FROM c WHERE salary_currency = 'RUR' GROUP BY city_id, profession_id
