-- uses: vacancy_details
SELECT stat_date, company_name, count(*) AS active_vacancies,
       (round(avg(middle_cents)) / 100)::DECIMAL(12, 2) AS avg_salary,
       max(salary_to_rub) AS max_salary, count(DISTINCT city_id) AS cities_count
FROM vacancy_details
JOIN (SELECT DATE '2026-06-01' + range::INT AS stat_date FROM range(30))
  ON published_at::DATE BETWEEN stat_date - 90 AND stat_date
WHERE is_active AND company_name IS NOT NULL GROUP BY stat_date, company_name
