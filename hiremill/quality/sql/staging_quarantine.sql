-- uses: staged_postings
SELECT vacancy_id, source, unnest(broken_rules) AS rule FROM staged_postings
