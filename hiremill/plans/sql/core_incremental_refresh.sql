-- uses: staged_postings
SELECT *, ((SELECT count(*) FROM vacancies) + sum(inserted) OVER (ORDER BY load_month))::BIGINT
              AS core_rows
FROM (SELECT date_trunc('month', loaded_at)::DATE AS load_month,
             count(*) FILTER (len(broken_rules) = 0 AND v.source IS NULL) AS inserted,
             count(*) FILTER (len(broken_rules) = 0 AND v.source IS NOT NULL) AS replaced,
             count(*) FILTER (len(broken_rules) > 0) AS quarantined
      FROM staged_postings AS s
      LEFT JOIN vacancies AS v ON v.vacancy_id::VARCHAR = s.vacancy_id AND v.source = s.source
      GROUP BY load_month)
