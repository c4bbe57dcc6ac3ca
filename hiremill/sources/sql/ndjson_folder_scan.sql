-- uses: classified_lines
SELECT source, ds, id AS vacancy_id, title, company,
       if(json_type(j, '$.technology_slugs') = 'ARRAY', json_array_length(j, '$.technology_slugs'),
          coalesce(json_array_length(j, '$.key_skills'), 0))::INT AS skill_entries
FROM classified_lines WHERE kind = 'record'
