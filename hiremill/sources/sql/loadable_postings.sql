-- The staged rows that core can hold.
-- uses: staged_postings
SELECT * REPLACE (try_cast(vacancy_id AS BIGINT) AS vacancy_id)
FROM staged_postings WHERE len(broken_rules) = 0
