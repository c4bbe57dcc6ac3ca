-- uses: vacancy_details
SELECT DATE '2026-06-30' AS stat_date, company_name, count(*) AS active_vacancies,
       (round(avg(middle_cents)) / 100)::DECIMAL(12, 2) AS avg_salary,
       max(salary_to_rub) AS max_salary, count(DISTINCT city_id) AS cities_count
FROM vacancy_details
WHERE is_active AND company_name IS NOT NULL AND published_at >= TIMESTAMP '2026-04-01'
GROUP BY company_name
