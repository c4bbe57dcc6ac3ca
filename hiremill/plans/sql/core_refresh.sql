-- uses: refreshed_vacancies, refreshed_links, dim_companies, dim_cities
SELECT vacancy_id, source, title, name AS company_name, city_name, salary_from_rub, salary_to_rub,
       published_at, is_active,
       (SELECT count(*) FROM refreshed_links AS l WHERE l.vacancy_id = v.vacancy_id) AS skill_count,
       refreshed
FROM refreshed_vacancies AS v
LEFT JOIN dim_companies USING (company_id) LEFT JOIN dim_cities USING (city_id)
