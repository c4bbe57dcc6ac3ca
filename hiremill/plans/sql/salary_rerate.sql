WITH rates(salary_currency, rate) AS (
    VALUES ('RUR', 1), ('RUB', 1), ('EUR', 95), ('USD', 80), ('KZT', 0.16))
SELECT vacancy_id, source, new_from AS salary_from_rub, new_to AS salary_to_rub,
       new_from IS DISTINCT FROM salary_from_rub OR new_to IS DISTINCT FROM salary_to_rub AS changed
FROM (SELECT *,
             if(rate IS NULL, salary_from_rub, try_cast(salary_from * rate AS DECIMAL(12, 2)))
                 AS new_from,
             if(rate IS NULL, salary_to_rub, try_cast(salary_to * rate AS DECIMAL(12, 2))) AS new_to
      FROM vacancies LEFT JOIN rates USING (salary_currency))
