-- uses: refreshed_links, dim_skills
SELECT vacancy_id, skill_name, replaced
FROM (SELECT DISTINCT * FROM refreshed_links) LEFT JOIN dim_skills USING (skill_id)
