-- Staging, with its payloads, after loading the whole lake.
-- uses: staged_postings, classified_lines
SELECT vacancy_id, source, title, false AS is_new, object_key, line_no, line AS raw_json
FROM staged_postings
UNION ALL
SELECT vacancy_id, source, title, true, object_key, line_no, line
FROM classified_lines ANTI JOIN vacancies_raw USING (vacancy_id, source)
WHERE kind = 'record'
QUALIFY row_number() OVER (PARTITION BY vacancy_id, source ORDER BY ds, object_key, line_no) = 1
