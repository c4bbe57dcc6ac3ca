SELECT replace(phrase, ' ', '_') AS query_slug,
       row_number() OVER (PARTITION BY phrase
                          ORDER BY discovered_at DESC NULLS LAST, date_posted DESC, id)::INT
           AS position,
       id::VARCHAR AS vacancy_id, job_title,
       id::VARCHAR NOT IN (SELECT vacancy_id FROM vacancies_raw WHERE source = 'flat_board')
           AS is_new
FROM (SELECT DISTINCT * FROM flat_feed)
JOIN (VALUES ('data engineer'), ('analytics engineer'), ('data analyst'), ('ml engineer'))
    AS searches(phrase) ON contains(lower(job_title), phrase)
WHERE list_has_any([place.country_code FOR place IN locations], ['RU', 'DE', 'NL', 'PL', 'CZ'])
  AND date_posted >= DATE '2026-06-20'
  AND coalesce(max_annual_salary_usd, min_annual_salary_usd) >= 1
QUALIFY position <= 10
