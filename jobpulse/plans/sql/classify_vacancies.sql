-- Every vacancy row tagged with each profession whose alias its normalised title contains.
WITH v AS (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies)
SELECT v.vacancy_id, v.city_id, p.profession_id, v.profession, v.dt, v.dt_t
FROM v JOIN profession p
  ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
