-- uses: loadable_postings
SELECT day - days_back AS period_start, skill_name, count(*) AS postings
FROM (SELECT *, unnest(range(7))::INT AS days_back
      FROM (SELECT published_at::DATE AS day, unnest(skills) AS skill_name FROM loadable_postings))
WHERE day IS NOT NULL GROUP BY ALL
