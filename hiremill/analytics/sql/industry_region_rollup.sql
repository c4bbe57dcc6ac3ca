-- uses: vacancy_details
SELECT ['cell', 'industry', 'region', 'total'][grouping(i, r) + 1] AS level,
       coalesce(i, 'All') AS industry, coalesce(r, 'All') AS region, count(*) AS vacancy_count,
       count(DISTINCT company_id) AS company_count,
       (round(avg(middle_cents)) / 100)::DECIMAL(12, 2) AS avg_salary
FROM (SELECT *, coalesce(industry, 'Unknown') AS i, coalesce(region, 'Unknown') AS r
      FROM vacancy_details WHERE is_active)
GROUP BY CUBE (i, r)
