-- uses: classified_lines
SELECT vacancy_id, source, is_active AND NOT expired AS is_active,
       if(expired, TIMESTAMP '2026-06-30', updated_at) AS updated_at, expired
FROM (SELECT *, (is_active AND published_at < TIMESTAMP '2026-05-31') IS TRUE AND NOT EXISTS (
                    SELECT 1 FROM classified_lines AS seen
                    WHERE seen.ds >= DATE '2026-06-20' AND seen.source = v.source
                      AND seen.id = v.vacancy_id::VARCHAR) AS expired
      FROM vacancies AS v)
