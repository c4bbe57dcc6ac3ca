-- uses: staged_postings
SELECT dimension, name, count(DISTINCT [value]) AS value_count, bool_or(value IS NULL) AS has_null,
       min(value) AS smallest, max(value) AS largest, count(*) AS postings
FROM (SELECT 'company', company, industry FROM staged_postings
      UNION ALL SELECT 'city', city, region FROM staged_postings) AS given(dimension, name, value)
WHERE name IS NOT NULL GROUP BY dimension, name HAVING value_count > 1
