-- uses: skill_sets
WITH items AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS baskets FROM skill_sets)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS together,
       max(a.baskets) AS count_a, max(b.baskets) AS count_b,
       together * (SELECT count(DISTINCT vacancy_id) FROM skill_sets) / (count_a * count_b) AS lift
FROM items AS a JOIN items AS b ON a.vacancy_id = b.vacancy_id AND a.skill_name < b.skill_name
GROUP BY skill_a, skill_b
