-- uses: classified_lines
WITH members AS (
    SELECT source, ds, count(*) OVER (PARTITION BY source) AS all_records,
           unnest(json_keys(j)) AS member, unnest(json_type(j, '$.*')) AS type
    FROM classified_lines WHERE kind = 'record')
SELECT source, member,
       if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number',
          if(type = 'VARCHAR', 'string', lower(type))) AS json_type,
       count(*) AS records, count(*) / max(all_records) AS share,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM members GROUP BY ALL
