-- uses: staged_postings
WITH cells AS (
    SELECT source, field, value, count(value) OVER (PARTITION BY source, field, value) AS uses
    FROM staged_postings UNPIVOT INCLUDE NULLS (
        value FOR field IN (title, company, industry, city, region, currency, level, employment)))
SELECT source, field, count(*) AS staged_rows, count(value) AS filled,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value
FROM cells GROUP BY source, field
