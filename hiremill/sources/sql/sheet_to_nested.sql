WITH forms AS (SELECT '^[\s\p{Z}]*([+-]?[0-9]{1,18})[\s\p{Z}]*$' AS whole_number,
                      '^[\s\p{Z}]+|[\s\p{Z}]+$' AS outer_space)
SELECT row_no, id, name, published_at,
       {id: employer_id, name: employer_name, industry: employer_industry} AS employer,
       {id: area_id, name: area_name, parent: {id: area_parent_id, name: area_parent_name}} AS area,
       {'from': try_cast(regexp_extract(salary_from, whole_number, 1) AS BIGINT),
        'to': try_cast(regexp_extract(salary_to, whole_number, 1) AS BIGINT),
        currency: salary_currency, gross: coalesce(upper(salary_gross) = 'TRUE', false)} AS salary,
       {id: experience_id, name: experience_name} AS experience,
       {id: employment_id, name: employment_name} AS employment,
       {id: schedule_id, name: schedule_name} AS schedule,
       [{name: regexp_replace(piece, outer_space, '', 'g')}
        FOR piece IN string_split(coalesce(key_skills, ''), ',')
        IF regexp_replace(piece, outer_space, '', 'g') <> ''] AS key_skills
FROM sheet_rows, forms
