-- uses: classified_lines
SELECT DISTINCT ON (source, vacancy_id) source, vacancy_id, ds, object_key, line_no, title,
       count(*) OVER (PARTITION BY source, vacancy_id) AS sightings
FROM classified_lines WHERE id <> '' ORDER BY ds DESC, object_key DESC, line_no DESC
