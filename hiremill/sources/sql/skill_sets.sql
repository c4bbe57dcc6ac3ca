-- The distinct skill names of each vacancy id.
SELECT DISTINCT vacancy_id, skill_name FROM vacancy_skills JOIN skills USING (skill_id)
