-- uses: refreshed_vacancies
SELECT vacancy_id, source, title, experience_level, salary_currency, published_at, is_active,
       refreshed
FROM refreshed_vacancies
