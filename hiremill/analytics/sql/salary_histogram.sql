-- uses: vacancy_details
WITH paid AS (
    SELECT source, least(greatest(pay_cents // 2500000, 0), 40) * 25000 AS band_start
    FROM vacancy_details WHERE is_active AND pay_cents IS NOT NULL)
SELECT source, band_start, count(paid.source) AS vacancy_count,
       sum(vacancy_count) OVER (PARTITION BY source ORDER BY band_start)
           / sum(vacancy_count) OVER (PARTITION BY source) AS cumulative_share
FROM (SELECT source, unnest(range(41)) * 25000 AS band_start FROM paid GROUP BY source)
LEFT JOIN paid USING (source, band_start) GROUP BY source, band_start
