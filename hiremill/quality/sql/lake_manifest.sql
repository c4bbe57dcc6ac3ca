-- uses: classified_lines
SELECT object_key, source, ds, count(*) AS line_count,
       count(*) FILTER (kind = 'record') AS record_count,
       count(*) FILTER (kind = 'blank') AS blank_count,
       count(*) FILTER (kind = 'unreadable') AS unreadable_count,
       count(DISTINCT nullif(id, '')) AS distinct_ids, sum(strlen(line))::BIGINT AS byte_count,
       max(landed_at) AS landed_at
FROM classified_lines GROUP BY object_key, source, ds
