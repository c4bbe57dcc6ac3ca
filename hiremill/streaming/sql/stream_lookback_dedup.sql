-- uses: classified_lines
WITH marked AS (
    SELECT *, ds - lag(ds) OVER (PARTITION BY source, vacancy_id ORDER BY ds) > 10 AS breaks
    FROM classified_lines WHERE id <> '')
SELECT source, vacancy_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS sightings
FROM (SELECT *, count(nullif(breaks, false)) OVER (PARTITION BY source, vacancy_id ORDER BY ds)
                    AS appearance
      FROM marked)
GROUP BY source, vacancy_id, appearance
