-- New ids are open; here they are negative.
-- uses: loadable_postings
SELECT skill_id, skill_name, false AS is_new FROM skills
UNION ALL
SELECT -row_number() OVER (ORDER BY skill), skill, true
FROM (SELECT unnest(skills) AS skill FROM loadable_postings EXCEPT SELECT skill_name FROM skills)
