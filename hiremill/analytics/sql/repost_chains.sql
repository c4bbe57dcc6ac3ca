-- uses: vacancy_details
WITH marked AS (
    SELECT *, published_at > INTERVAL 30 DAY + lag(published_at)
                  OVER (PARTITION BY company_id, city_id, title_key ORDER BY published_at) AS breaks
    FROM vacancy_details
    WHERE company_id IS NOT NULL AND city_id IS NOT NULL AND published_at IS NOT NULL),
chained AS (
    SELECT *, count(nullif(breaks, false))
                  OVER (PARTITION BY company_id, city_id, title_key ORDER BY published_at) AS chain
    FROM marked)
SELECT company_id, city_id, title_key, min(published_at) AS first_at, max(published_at) AS last_at,
       count(*) AS postings, count(DISTINCT source) AS source_count
FROM chained GROUP BY company_id, city_id, title_key, chain HAVING count(*) > 1
