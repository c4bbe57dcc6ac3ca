-- uses: vacancy_details
WITH shares AS (
    SELECT city_name, company_name, count(*) AS vacancies,
           count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share
    FROM vacancy_details WHERE is_active AND company_name IS NOT NULL
    GROUP BY city_name, company_name)
SELECT city_name, sum(vacancies)::BIGINT AS vacancy_count, count(*) AS employer_count,
       first(company_name ORDER BY vacancies DESC, company_name) AS top_employer,
       max(share) AS top_share, list_sum(max(vacancies, 5)) / sum(vacancies) AS top_five_share,
       sum(share * share) AS concentration
FROM shares GROUP BY city_name
