-- uses: vacancy_details
SELECT stat_date, strftime(stat_date, '%Y%m')::INT AS stat_month, skill_name, city_name,
       count(*) AS vacancy_count, max(to_cents) / 100 AS max_salary
FROM vacancy_details JOIN vacancy_skills USING (vacancy_id) JOIN skills USING (skill_id)
JOIN (VALUES (DATE '2026-05-31'), (DATE '2026-06-29'), (DATE '2026-06-30')) AS dates(stat_date)
  ON created_at::DATE <= stat_date
WHERE is_active GROUP BY stat_date, skill_name, city_name
