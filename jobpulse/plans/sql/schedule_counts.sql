-- Per city and profession, run date 2024-06-03: row counts per work schedule.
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
       nullif(count(*) FILTER (WHERE schedule = 'flexible'), 0) AS flexible_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'remote'), 0) AS remote_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'fullDay'), 0) AS full_day_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'shift'), 0) AS shift_schedule_cnt,
       nullif(count(*) FILTER (WHERE schedule = 'flyInFlyOut'), 0) AS fly_in_fly_out_schedule_cnt
FROM c GROUP BY city_id, profession_id
