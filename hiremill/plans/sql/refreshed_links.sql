-- The link table after the transform.
-- uses: loadable_postings, dim_skills
SELECT vacancy_id, skill_id, false AS replaced
FROM vacancy_skills ANTI JOIN loadable_postings USING (vacancy_id)
UNION ALL
SELECT vacancy_id, min(skill_id), true
FROM (SELECT vacancy_id, unnest(skills) AS skill_name FROM loadable_postings)
JOIN dim_skills USING (skill_name) GROUP BY vacancy_id, skill_name
