-- Without loaded_at, which is the time of the load.
-- uses: vacancy_details
SELECT stat_date, strftime(stat_date, '%Y%m')::INT AS stat_month, company_name,
       count(*) AS active_vacancies, round(avg(middle_cents)) / 100 AS avg_salary,
       max(to_cents) / 100 AS max_salary, count(DISTINCT city_id) AS cities_count
FROM vacancy_details
JOIN (VALUES (DATE '2026-05-31'), (DATE '2026-06-30')) AS dates(stat_date)
  ON published_at >= stat_date - 90
WHERE is_active AND company_name IS NOT NULL GROUP BY stat_date, company_name
