-- uses: market_scopes
SELECT DATE '2026-06-30' AS stat_date, scope, city_name, count(vacancy_id) AS total_vacancies,
       count(DISTINCT company_id) AS active_companies,
       (round(avg(middle_cents)) / 100)::DECIMAL(12, 2) AS avg_salary,
       (round(median(pay_cents)) / 100)::DECIMAL(12, 2) AS median_salary,
       count(nullif(remote_possible, false)) AS remote_vacancies,
       count(nullif(remote_possible, true)) AS office_vacancies,
       count(if(experience_level = 'entry_level', 1, NULL)) AS junior_vacancies,
       count(if(experience_level = 'mid_level', 1, NULL)) AS middle_vacancies,
       count(if(experience_level IN ('senior', 'manager', 'executive'), 1, NULL))
           AS senior_vacancies
FROM market_scopes GROUP BY scope, city_name
