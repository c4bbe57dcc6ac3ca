SELECT 'unknown_company' AS check_name, count(company_id) AS violations
FROM vacancies ANTI JOIN companies USING (company_id)
UNION ALL SELECT 'unknown_city', count(city_id) FROM vacancies ANTI JOIN cities USING (city_id)
UNION ALL SELECT 'link_without_vacancy', count(*)
FROM vacancy_skills ANTI JOIN vacancies USING (vacancy_id)
UNION ALL SELECT 'link_without_skill', count(*)
FROM vacancy_skills ANTI JOIN skills USING (skill_id)
UNION ALL SELECT 'repeated_company_name', count(*)
FROM (SELECT 1 FROM companies GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'repeated_city_name', count(*)
FROM (SELECT 1 FROM cities GROUP BY city_name HAVING count(*) > 1)
UNION ALL SELECT 'repeated_skill_name', count(*)
FROM (SELECT 1 FROM skills GROUP BY skill_name HAVING count(*) > 1)
UNION ALL SELECT 'name_too_long', (SELECT count(*) FROM companies WHERE length(name) > 200)
                                  + (SELECT count(*) FROM cities WHERE length(city_name) > 40)
                                  + (SELECT count(*) FROM skills WHERE length(skill_name) > 100)
UNION ALL SELECT 'reversed_salary', count(*) FROM vacancies WHERE salary_from > salary_to
UNION ALL SELECT 'no_publication_time', count(*) FROM vacancies WHERE published_at IS NULL
