-- uses: new_sheet_postings
SELECT id AS vacancy_id, name AS title, employer.name AS company, area.name AS city, published_at,
       salary."from" AS salary_from, salary."to" AS salary_to, salary.gross AS gross,
       [skill.name FOR skill IN key_skills] AS skills
FROM new_sheet_postings
