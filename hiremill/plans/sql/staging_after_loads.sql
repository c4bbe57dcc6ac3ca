-- Staging after loading the lake and the sheet.
-- uses: staging_after_lake, new_sheet_postings
SELECT vacancy_id, source, raw_json, NULL::TIMESTAMP AS loaded_at FROM staging_after_lake
UNION ALL SELECT id, 'sheet', to_json(posting)::VARCHAR, NULL FROM new_sheet_postings AS posting
