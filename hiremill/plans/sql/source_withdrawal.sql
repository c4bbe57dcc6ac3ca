-- A fact row counts its vacancies, so it changes exactly if it loses some of them and keeps others.
-- uses: vacancy_details, market_scopes
WITH stored_rows(table_name, stays, loses) AS (
    SELECT 'vacancies_raw', source <> 'sheet', false FROM vacancies_raw
    UNION ALL SELECT 'vacancies', source <> 'sheet', false FROM vacancies
    UNION ALL
    SELECT 'vacancy_skills', bool_or(source IS DISTINCT FROM 'sheet'), false
    FROM vacancy_skills LEFT JOIN vacancies USING (vacancy_id) GROUP BY vacancy_id, skill_id
    UNION ALL
    SELECT 'skills_stats', bool_or(source <> 'sheet'), bool_or(source = 'sheet')
    FROM vacancy_details JOIN vacancy_skills USING (vacancy_id) JOIN skills USING (skill_id)
    WHERE is_active GROUP BY skill_name, city_name
    UNION ALL
    SELECT 'company_stats', bool_or(source <> 'sheet'), bool_or(source = 'sheet')
    FROM vacancies JOIN companies USING (company_id)
    WHERE is_active AND published_at >= TIMESTAMP '2026-04-01' GROUP BY name
    UNION ALL
    SELECT 'market_dynamics', scope = 'total' OR bool_or(source <> 'sheet'),
           bool_or(source = 'sheet')
    FROM market_scopes GROUP BY scope, city_name)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(*) FILTER (stays AND loses) AS rows_changed
FROM (VALUES ('vacancies_raw'), ('vacancies'), ('vacancy_skills'), ('skills_stats'),
             ('company_stats'), ('market_dynamics')) AS listed(table_name)
LEFT JOIN stored_rows USING (table_name) GROUP BY table_name
