-- uses: loadable_postings, vacancy_details
WITH entries AS (
    SELECT city_name, if(staged.source IS NULL, 'kept', 'removed') AS fate
    FROM vacancy_details LEFT JOIN loadable_postings AS staged USING (vacancy_id, source)
    WHERE is_active
    UNION ALL SELECT coalesce(city, 'Unknown'), 'added' FROM loadable_postings)
SELECT city_name, count(*) FILTER (fate <> 'added') AS total_before,
       count(*) FILTER (fate = 'removed') AS removed, count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate <> 'removed') AS total_after
FROM entries GROUP BY city_name
