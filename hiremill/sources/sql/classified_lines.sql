-- Every lake line with its kind and its fields.
-- uses: parsed_payloads
SELECT *, coalesce(id, '') AS vacancy_id,
       CASE WHEN j IS NOT NULL THEN 'record'
            WHEN regexp_full_match(line, '[\s\p{Z}]*') THEN 'blank' ELSE 'unreadable' END AS kind
FROM parsed_payloads WHERE layer = 'lake'
