-- Vacancies with their dimensions' values, and their rouble salaries in whole cents.
SELECT vacancies.*, companies.name AS company_name, industry, region,
       cities.city_name AS known_city, coalesce(cities.city_name, 'Unknown') AS city_name,
       trim(lower(title), ' ') AS title_key,
       (salary_from_rub * 100)::BIGINT AS from_cents, (salary_to_rub * 100)::BIGINT AS to_cents,
       coalesce(from_cents, to_cents) AS pay_cents, (from_cents + to_cents) / 2 AS middle_cents
FROM vacancies LEFT JOIN companies USING (company_id) LEFT JOIN cities USING (city_id)
