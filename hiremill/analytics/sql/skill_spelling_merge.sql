WITH linked AS (
    SELECT trim(regexp_replace(lower(skill_name), '[ _-]+', ' ', 'g'), ' ') AS skill_key,
           skill_name, vacancy_id, count(DISTINCT vacancy_id) OVER (PARTITION BY skill_name) AS uses
    FROM skills LEFT JOIN vacancy_skills USING (skill_id))
SELECT skill_key, list_sort(list(DISTINCT skill_name)) AS spellings,
       count(DISTINCT vacancy_id) AS vacancy_ids,
       first(skill_name ORDER BY uses DESC, skill_name) AS main_name
FROM linked GROUP BY skill_key
