-- uses: vacancy_details, skill_sets
SELECT city_name,
       row_number() OVER (PARTITION BY city_name ORDER BY count(*) DESC, skill_name)::INT
           AS position,
       skill_name, count(*) AS vacancy_count, count(*) / max(in_city) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY city_name) AS in_city
      FROM vacancy_details WHERE is_active)
JOIN skill_sets USING (vacancy_id) GROUP BY city_name, skill_name
QUALIFY position <= 10
