-- Rouble salaries per region and profession, every currency converted at the rate of the publication day.
WITH r AS (
    SELECT DISTINCT currency, rate_date, rate / nominal AS rate_to_rur FROM currency_rates
), v AS (
    SELECT v.*, a.country, a.region_id, replace(lower(v.profession), '-', ' ') AS lower_name,
           (v.salary_from + v.salary_to) / 2 *
           CASE WHEN v.salary_currency = 'RUR' THEN 1.0 ELSE
             (SELECT arg_max(r.rate_to_rur, r.rate_date) FROM r
              WHERE r.currency = v.salary_currency AND r.rate_date <= v.dt) END AS salary_rur
    FROM vacancies v JOIN areas a ON v.city_id = a.city_id
), c AS (
    SELECT v.*, p.profession_id FROM v JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
    WHERE v.salary_rur IS NOT NULL
)
SELECT country, region_id, profession_id, count(*) AS rows,
       round(avg(salary_rur)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_salary_rur,
       quantile_disc(salary_rur, 0.5) AS median_salary_rur
FROM c GROUP BY ALL
