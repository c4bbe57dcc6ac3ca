SELECT row_number() OVER (ORDER BY discovered_at DESC NULLS LAST, date_posted DESC, id)::INT
           AS position,
       id, job_title, company, date_posted, discovered_at,
       coalesce(max_annual_salary_usd, min_annual_salary_usd) AS salary_usd
FROM (SELECT DISTINCT * FROM flat_feed)
WHERE job_title ILIKE '%engineer%' AND date_posted >= DATE '2026-05-31' AND remote
  AND list_has_any(technology_slugs, ['etl', 'streaming']) AND salary_usd >= 30000
ORDER BY position LIMIT 500
