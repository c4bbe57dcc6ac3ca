-- uses: vacancy_details
SELECT stat_date, city_name, count(*) AS total_vacancies,
       count(DISTINCT company_id) AS active_companies,
       (round(median(pay_cents)) / 100)::DECIMAL(12, 2) AS median_salary
FROM vacancy_details
JOIN (SELECT last_day(DATE '2025-01-01' + to_months(range::INT)) AS stat_date FROM range(18))
  ON published_at::DATE <= stat_date
WHERE is_active GROUP BY stat_date, city_name
