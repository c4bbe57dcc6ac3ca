-- uses: classified_lines
WITH batched AS (
    SELECT object_key, source, vacancy_id,
           ceil(row_number() OVER (PARTITION BY object_key ORDER BY line_no) / 1000)::INT
               AS batch_no
    FROM classified_lines WHERE kind = 'record')
SELECT object_key, batch_no, sum(copies)::BIGINT AS records,
       count(*) FILTER (raw_json IS NULL) AS new_keys,
       count(*) FILTER (raw_json IS NULL AND copies > 1) AS clashing_keys,
       clashing_keys > 0 AS rejected
FROM (SELECT *, count(*) AS copies FROM batched GROUP BY ALL)
LEFT JOIN vacancies_raw USING (vacancy_id, source) GROUP BY object_key, batch_no
