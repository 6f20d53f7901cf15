-- Rows with a report date, dt replaced by it.
SELECT * REPLACE (dt_t AS dt) FROM vacancies WHERE dt_t IS NOT NULL
