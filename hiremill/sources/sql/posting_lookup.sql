SELECT vacancy_id, id IS NOT NULL AS found, name AS title, employer.name AS company,
       area.name AS city, salary."from" AS salary_from, salary.currency AS currency,
       if(found, coalesce([skill.name FOR skill IN key_skills IF skill.name <> ''], []), NULL)
           AS skills
FROM vacancies_raw LEFT JOIN (SELECT DISTINCT * FROM nested_feed) ON id = vacancy_id
WHERE source = 'nested_board'
