-- uses: refreshed_vacancies, refreshed_links, dim_companies, dim_cities, dim_skills
SELECT table_name, rows_before, rows_before AS rows_after_failure, rows_after
FROM (VALUES
    ('companies', (SELECT count(*) FROM companies), (SELECT count(*) FROM dim_companies)),
    ('cities', (SELECT count(*) FROM cities), (SELECT count(*) FROM dim_cities)),
    ('skills', (SELECT count(*) FROM skills), (SELECT count(*) FROM dim_skills)),
    ('vacancies', (SELECT count(*) FROM vacancies), (SELECT count(*) FROM refreshed_vacancies)),
    ('vacancy_skills', (SELECT count(*) FROM vacancy_skills),
     (SELECT count(*) FROM refreshed_links))
) AS counts(table_name, rows_before, rows_after)
