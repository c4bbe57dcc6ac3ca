-- uses: vacancy_details
SELECT DISTINCT ON (v.vacancy_id, v.source)
       v.vacancy_id, v.source, t.vacancy_id AS twin_id, t.source AS twin_source,
       (epoch_us(v.published_at) - epoch_us(t.published_at)) // 1000000 AS gap_seconds
FROM vacancy_details AS v JOIN vacancy_details AS t USING (company_id, city_id, title_key)
WHERE t.source <> v.source AND (t.published_at, t.source) < (v.published_at, v.source)
  AND t.published_at >= v.published_at - INTERVAL 72 HOUR
ORDER BY t.published_at DESC, t.source DESC, t.vacancy_id DESC
