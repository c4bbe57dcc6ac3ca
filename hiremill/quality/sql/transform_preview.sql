-- uses: loadable_postings, vacancy_details
WITH versions AS (
    SELECT 'old' AS side, vacancy_id, source, title, company_name, known_city AS city_name,
           salary_from, salary_to, salary_currency, salary_gross, salary_from_rub, salary_to_rub,
           experience_level, employment_type, schedule, remote_possible, published_at, is_active
    FROM vacancy_details
    UNION ALL
    SELECT 'new', vacancy_id, source, title, company, city,
           salary_from, salary_to, currency, false, salary_from_rub, salary_to_rub,
           level, employment, schedule, remote_possible, published_at, true
    FROM loadable_postings),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM versions) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (side, vacancy_id, source)))))
SELECT source, column_name, count(*) AS replaced,
       count(*) FILTER (was.value IS NULL AND becomes.value IS NOT NULL) AS filled,
       count(*) FILTER (was.value IS NOT NULL AND becomes.value IS NULL) AS cleared,
       count(*) FILTER (was.value <> becomes.value) AS changed
FROM cells AS was JOIN cells AS becomes USING (vacancy_id, source, column_name)
WHERE was.side = 'old' AND becomes.side = 'new' GROUP BY ALL
