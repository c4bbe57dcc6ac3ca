-- The sheet rows that a load adds to staging, as nested postings.
-- uses: sheet_to_nested
SELECT * EXCLUDE (row_no) FROM sheet_to_nested
WHERE id IS NOT NULL AND name IS NOT NULL
  AND id NOT IN (SELECT vacancy_id FROM vacancies_raw WHERE source = 'sheet')
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
