-- uses: vacancy_details, skill_sets
SELECT skill_name, count(*) AS vacancy_count, median(ratio) AS median_ratio
FROM (SELECT vacancy_id,
             pay_cents / median(pay_cents) OVER (PARTITION BY city_id, experience_level) AS ratio
      FROM vacancy_details WHERE is_active AND pay_cents > 0)
JOIN skill_sets USING (vacancy_id) GROUP BY skill_name
