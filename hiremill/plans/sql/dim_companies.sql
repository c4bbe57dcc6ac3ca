-- New ids are open; here they are negative.
-- uses: loadable_postings
SELECT company_id, name, industry, false AS is_new FROM companies
UNION ALL
SELECT -row_number() OVER (ORDER BY company), company, min(industry), true FROM loadable_postings
WHERE company IS NOT NULL AND company NOT IN (SELECT name FROM companies) GROUP BY company
