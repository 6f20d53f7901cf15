-- Per publication week (dt = its report Monday): rows and rows written at or after Monday + 10.
SELECT dt - CAST(isodow(dt) - 1 AS INTEGER) + 7 AS dt, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(dt - CAST(isodow(dt) - 1 AS INTEGER) + 10 AS TIMESTAMP)) AS late_rows
FROM vacancies GROUP BY 1
