-- uses: vacancy_details
WITH sorted AS (
    SELECT city_name, coalesce(experience_level, 'Unknown') AS experience_level, count(*) AS n,
           list(pay_cents ORDER BY pay_cents) AS cents
    FROM vacancy_details WHERE is_active AND pay_cents IS NOT NULL GROUP BY ALL),
picked AS (
    SELECT *, [round((cents[place // 100 + 1] * (100 - place % 100)
                      + cents[(place + 99) // 100 + 1] * (place % 100)) / 100) / 100
               FOR place IN [q * (n - 1) FOR q IN [10, 25, 50, 75, 90]]]::DECIMAL(12, 2)[] AS p
    FROM sorted)
SELECT city_name, experience_level, n AS vacancy_count,
       p[1] AS p10, p[2] AS p25, p[3] AS p50, p[4] AS p75, p[5] AS p90
FROM picked
