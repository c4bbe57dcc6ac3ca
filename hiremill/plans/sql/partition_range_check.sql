SELECT CASE WHEN published_at IS NULL THEN 'undated' WHEN year(published_at) < 2024 THEN 'too_early'
            WHEN year(published_at) > 2026 THEN 'too_late' ELSE strftime(published_at, '%Y%m')
       END AS partition_name,
       coalesce(year(published_at) BETWEEN 2024 AND 2026, false) AS accepted,
       count(*) AS row_count, min(published_at) AS first_at, max(published_at) AS last_at
FROM vacancies GROUP BY ALL
