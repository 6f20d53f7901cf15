-- Problems in the profession dictionary.
SELECT profession_id, 'duplicate_id' AS problem, NULL::VARCHAR AS alias FROM profession
 WHERE profession_id IN (SELECT profession_id FROM profession GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT profession_id, 'null_id', NULL FROM profession WHERE profession_id IS NULL
UNION ALL SELECT profession_id, 'no_alias', NULL FROM profession WHERE name IS NULL AND en_name IS NULL
UNION ALL SELECT profession_id, 'alias_not_lower', a FROM (
    SELECT profession_id, unnest([name, en_name]) AS a FROM profession) WHERE a IS NOT NULL AND a <> lower(a)
UNION ALL SELECT profession_id, 'alias_has_hyphen', a FROM (
    SELECT profession_id, unnest([name, en_name]) AS a FROM profession) WHERE a IS NOT NULL AND contains(a, '-')
