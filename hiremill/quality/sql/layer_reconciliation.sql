-- uses: parsed_payloads
WITH present AS (
    SELECT source, coalesce(staged_id, id) AS id, layer FROM parsed_payloads
    UNION ALL SELECT source, vacancy_id::VARCHAR, 'core' FROM vacancies)
SELECT source, in_lake, in_staging, in_core, count(*) AS postings
FROM (SELECT source, bool_or(layer = 'lake') AS in_lake, bool_or(layer = 'staging') AS in_staging,
             bool_or(layer = 'core') AS in_core
      FROM present WHERE id <> '' GROUP BY source, id)
GROUP BY ALL
