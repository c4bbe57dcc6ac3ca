-- uses: vacancy_details
SELECT DATE '2026-06-30' AS stat_date, skill_name, city_name, count(*) AS vacancy_count,
       (round(avg(from_cents)) / 100)::DECIMAL(12, 2) AS avg_salary_from,
       (round(avg(to_cents)) / 100)::DECIMAL(12, 2) AS avg_salary_to,
       (round(median(pay_cents)) / 100)::DECIMAL(12, 2) AS median_salary,
       min(salary_from_rub) AS min_salary, max(salary_to_rub) AS max_salary,
       count(if(experience_level = 'entry_level', 1, NULL)) AS junior_count,
       count(if(experience_level = 'mid_level', 1, NULL)) AS middle_count,
       count(if(experience_level IN ('senior', 'manager', 'executive'), 1, NULL)) AS senior_count,
       count(nullif(remote_possible, false)) AS remote_count,
       count(nullif(remote_possible, true)) AS office_count
FROM vacancy_details JOIN vacancy_skills USING (vacancy_id) JOIN skills USING (skill_id)
WHERE is_active GROUP BY skill_name, city_name
