-- uses: vacancy_details
SELECT stat_date, city_name, count(*) AS total_vacancies,
       count(DISTINCT company_id) AS active_companies
FROM vacancy_details
JOIN (VALUES (DATE '2026-06-28'), (DATE '2026-06-29'), (DATE '2026-06-30')) AS dates(stat_date)
  ON created_at::DATE <= stat_date
WHERE is_active GROUP BY stat_date, city_name
