-- Per publication day: late rows, rows a Monday run would miss, longest delay.
SELECT dt, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(dt + 2 AS TIMESTAMP)) AS late_rows,
       count(*) FILTER (WHERE loaded_at >= CAST(dt + CAST(8 - isodow(dt) AS INTEGER) AS TIMESTAMP)) AS missed_by_weekly_run,
       CAST(max(CAST(loaded_at AS DATE) - dt) AS INTEGER) AS max_delay_days
FROM vacancies GROUP BY dt
