-- The vacancy table after the transform; loaded rows have no load times here.
-- uses: loadable_postings, dim_companies, dim_cities
SELECT *, false AS refreshed FROM vacancies ANTI JOIN loadable_postings USING (vacancy_id, source)
UNION ALL BY NAME
SELECT vacancy_id, source, title,
       (SELECT min(company_id) FROM dim_companies WHERE name = company) AS company_id,
       (SELECT min(city_id) FROM dim_cities WHERE city_name = city) AS city_id,
       salary_from, salary_to, currency AS salary_currency, false AS salary_gross,
       salary_from_rub, salary_to_rub, level AS experience_level, employment AS employment_type,
       schedule, remote_possible, published_at, true AS is_active, true AS refreshed
FROM loadable_postings
