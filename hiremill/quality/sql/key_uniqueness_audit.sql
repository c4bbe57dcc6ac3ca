WITH audited(table_name, key_columns) AS (VALUES
    ('flat_feed', 'id'), ('nested_feed', 'id'), ('sheet_rows', 'id'),
    ('vacancies_raw', 'vacancy_id, source'), ('companies', 'company_id'), ('cities', 'city_id'),
    ('skills', 'skill_id'), ('vacancies', 'vacancy_id, source'),
    ('vacancy_skills', 'vacancy_id, skill_id')),
per_key(table_name, copies) AS (
    SELECT 'flat_feed', count(*) FROM flat_feed GROUP BY id
    UNION ALL SELECT 'nested_feed', count(*) FROM nested_feed GROUP BY id
    UNION ALL SELECT 'sheet_rows', count(*) FROM sheet_rows GROUP BY id
    UNION ALL SELECT 'vacancies_raw', count(*) FROM vacancies_raw GROUP BY vacancy_id, source
    UNION ALL SELECT 'companies', count(*) FROM companies GROUP BY company_id
    UNION ALL SELECT 'cities', count(*) FROM cities GROUP BY city_id
    UNION ALL SELECT 'skills', count(*) FROM skills GROUP BY skill_id
    UNION ALL SELECT 'vacancies', count(*) FROM vacancies GROUP BY vacancy_id, source
    UNION ALL SELECT 'vacancy_skills', count(*) FROM vacancy_skills GROUP BY vacancy_id, skill_id)
SELECT table_name, key_columns, coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(copies) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       max(copies) AS most_copies
FROM audited LEFT JOIN per_key USING (table_name) GROUP BY ALL
