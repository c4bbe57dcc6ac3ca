-- New ids are open; here they are negative.
-- uses: loadable_postings
SELECT city_id, city_name, region, false AS is_new FROM cities
UNION ALL
SELECT -row_number() OVER (ORDER BY city), city, min(region), true FROM loadable_postings
WHERE city IS NOT NULL AND city NOT IN (SELECT city_name FROM cities) GROUP BY city
