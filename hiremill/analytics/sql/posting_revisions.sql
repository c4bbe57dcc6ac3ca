-- uses: classified_lines
WITH seen AS (
    SELECT source, vacancy_id, ds, title,
           coalesce(amounts[1], amounts[3])::DECIMAL(12, 2) AS lower_amount,
           row_number() OVER (PARTITION BY source, id ORDER BY ds, object_key, line_no) AS n,
           count(*) OVER (PARTITION BY source, vacancy_id) AS records
    FROM classified_lines WHERE id <> ''),
starts AS (
    SELECT * FROM seen
    QUALIFY (title, lower_amount) IS DISTINCT FROM
            lag((title, lower_amount)) OVER (PARTITION BY source, vacancy_id ORDER BY n))
SELECT source, vacancy_id, (row_number() OVER posting)::INT AS version_no, title, lower_amount,
       ds AS valid_from, lead(ds) OVER posting AS valid_to,
       coalesce(lead(n) OVER posting, records + 1) - n AS sightings
FROM starts WINDOW posting AS (PARTITION BY source, vacancy_id ORDER BY n)
