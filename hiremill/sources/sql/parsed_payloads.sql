-- The fields of every staged payload and every lake line.
WITH texts AS (
    SELECT 'staging' AS layer, vacancy_id AS staged_id, source, raw_json AS line, loaded_at
    FROM vacancies_raw
    UNION ALL BY NAME
    SELECT 'lake' AS layer, * FROM lake_lines),
objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS j
    FROM texts),
members AS (
    SELECT *,
           list_transform(
               json_extract(j, ['$.min_annual_salary', '$.min_annual_salary_usd', '$.salary.from',
                                '$.max_annual_salary', '$.max_annual_salary_usd', '$.salary.to']),
               lambda amount: amount ->> '$') AS written,
           list_transform(written, lambda amount: if(
               regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?'),
               try_cast(amount AS DECIMAL(14, 6)), NULL)) AS amounts,
           j ->> '$.date_posted' AS flat_date, j ->> '$.published_at' AS nested_time
    FROM objects)
SELECT *, j ->> '$.id' AS id,
       coalesce(j ->> '$.job_title', j ->> '$.name') AS title,
       coalesce(j ->> '$.company', j ->> '$.employer.name') AS company,
       coalesce(j ->> '$.company_object.industry', j ->> '$.employer.industry') AS industry,
       coalesce(j ->> '$.locations[0].city', j ->> '$.area.name') AS city,
       coalesce(j ->> '$.locations[0].state', j ->> '$.area.parent.name') AS region,
       coalesce(j ->> '$.salary_currency', j ->> '$.salary.currency') AS currency,
       coalesce(j ->> '$.seniority', j ->> '$.experience.id') AS level,
       coalesce(j ->> '$.employment_statuses[0]', j ->> '$.employment.id') AS employment,
       j ->> '$.schedule.id' AS schedule_id,
       list_distinct(list_filter(
           if((j ->> '$.technology_slugs') IS NULL,
              j ->> '$.key_skills[*].name', j ->> '$.technology_slugs[*]'),
           lambda skill: skill <> '')) AS skills,
       if(json_type(j, '$.remote') = 'BOOLEAN', (j ->> '$.remote') = 'true', NULL) AS remote,
       if(json_type(j, '$.hybrid') = 'BOOLEAN', (j ->> '$.hybrid') = 'true', NULL) AS hybrid,
       try_cast(coalesce(
           regexp_extract(flat_date, '^\d{4}-\d\d-\d\d$'),
           regexp_extract(
               nested_time, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(Z|[+-]\d\d:?\d\d)?$', 1)
       ) AS TIMESTAMP) AS published_at
FROM members
