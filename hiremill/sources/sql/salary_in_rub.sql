-- uses: staged_postings
SELECT vacancy_id, source, salary_from, salary_to, currency AS salary_currency,
       salary_from_rub, salary_to_rub
FROM staged_postings
