WITH keyed AS (
    SELECT company_id, regexp_extract_all(replace(lower(name), '"', ''), '[^ ]+') AS words,
           len(words) > 1 AND words[-1] IN ('llc', 'gmbh', 'bv', 'ltd', 'ооо') AS has_form,
           coalesce(array_to_string(if(has_form, words[:-2], words), ' '), '') AS name_key,
           (SELECT count(*) FROM vacancies WHERE company_id = companies.company_id) AS vacancy_count
    FROM companies)
SELECT company_id, name_key, vacancy_count,
       first(company_id) OVER (PARTITION BY name_key ORDER BY vacancy_count DESC, company_id)
           AS main_id
FROM keyed QUALIFY count(*) OVER (PARTITION BY name_key) > 1
