-- Five professions with the most similar canonical skill sets (Jaccard), per profession.
WITH c AS (
    SELECT v.*, p.profession_id
    FROM (SELECT *, replace(lower(profession), '-', ' ') AS lower_name FROM vacancies) v
    JOIN profession p
      ON coalesce(contains(v.lower_name, p.name), false) OR coalesce(contains(v.lower_name, p.en_name), false)
), s AS (
    SELECT DISTINCT profession_id, lower(trim(u.raw)) AS skill
    FROM c, unnest(c.skills) AS u(raw) WHERE u.raw IS NOT NULL AND trim(u.raw) <> ''
), sz AS (
    SELECT profession_id, count(*) AS n FROM s GROUP BY ALL
), pairs AS (
    SELECT a.profession_id AS a, b.profession_id AS b, count(*) AS common
    FROM s a JOIN s b ON a.skill = b.skill AND a.profession_id <> b.profession_id GROUP BY ALL
), scored AS (
    SELECT pairs.*, common / (sa.n + sb.n - common) AS jaccard
    FROM pairs JOIN sz sa ON sa.profession_id = a JOIN sz sb ON sb.profession_id = b
), r AS (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b ASC) AS rn FROM scored
)
SELECT a AS profession_id, b AS other_profession_id, common, jaccard, CAST(rn AS INTEGER) AS rank FROM r WHERE rn <= 5
