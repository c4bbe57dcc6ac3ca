-- Without the envelope itself, whose spacing and member order are open.
SELECT 'flat_board' AS source, id::VARCHAR AS vacancy_id, job_title AS title, company,
       19 AS member_count
FROM flat_feed
UNION SELECT 'nested_board', id, name, employer.name, 10 FROM nested_feed
