SELECT * FROM (VALUES
    ('cities', (SELECT count(*) FROM cities)),
    ('companies', (SELECT count(*) FROM companies)),
    ('skills', (SELECT count(*) FROM skills)),
    ('vacancies', (SELECT count(*) FROM vacancies)),
    ('vacancy_skills', (SELECT count(*) FROM vacancy_skills))
) AS counts(table_name, row_count)
