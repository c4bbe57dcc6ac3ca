-- Without created_at, which is the time of the load.
SELECT vacancy_id, source, title, remote_possible, false AS salary_gross, true AS is_active,
       NULL::TIMESTAMP AS published_at
FROM vacancies
