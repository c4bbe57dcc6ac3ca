-- Each active vacancy under its city, and again under the total.
-- uses: vacancy_details
SELECT * REPLACE (coalesce(known_city, 'All Cities') AS city_name),
       if(known_city IS NULL, 'no_city', 'city') AS scope
FROM vacancy_details WHERE is_active
UNION ALL
SELECT * REPLACE ('All Cities' AS city_name)
FROM vacancy_details RIGHT JOIN (SELECT 'total' AS scope) ON is_active
