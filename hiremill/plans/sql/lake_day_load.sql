-- uses: classified_lines
WITH judged AS (
    SELECT object_key, kind, staged.raw_json IS NULL AND row_number()
               OVER (PARTITION BY kind, vacancy_id, source ORDER BY object_key, line_no) = 1 AS wins
    FROM classified_lines LEFT JOIN vacancies_raw AS staged USING (vacancy_id, source)
    WHERE ds = DATE '2026-06-30')
SELECT object_key, count(*) FILTER (kind = 'record' AND wins) AS rows_written,
       count(*) FILTER (kind = 'record' AND NOT wins) AS rows_skipped,
       count(*) FILTER (kind = 'unreadable') AS rows_failed, rows_failed = 0 AS success
FROM judged GROUP BY object_key
