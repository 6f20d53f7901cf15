-- Daily data-quality counts of the vacancy feed.
WITH d AS (
    SELECT dt, count(*) AS rows, count(*) FILTER (WHERE vacancy_id IS NULL) AS null_id_rows,
           count(DISTINCT vacancy_id) AS distinct_ids, count(vacancy_id) AS id_rows
    FROM vacancies GROUP BY dt
), x AS (
    SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM vacancies) GROUP BY dt
)
SELECT d.dt, d.rows, d.null_id_rows, d.rows - x.distinct_rows AS exact_copy_rows, d.distinct_ids,
       d.id_rows - d.distinct_ids AS repeated_id_rows
FROM d JOIN x USING (dt)
