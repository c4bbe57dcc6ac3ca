-- uses: staged_postings
SELECT vacancy_id, source, title, company, industry, city, region, level AS experience_level,
       employment AS employment_type, schedule, remote_possible, false AS salary_gross, published_at
FROM staged_postings
