-- uses: skills_stats
SELECT skill_name, count(*) AS city_count, sum(vacancy_count)::BIGINT AS vacancy_count,
       (round(sum((avg_salary_from * 100)::BIGINT * vacancy_count)
              / sum(vacancy_count) FILTER (avg_salary_from IS NOT NULL)) / 100)::DECIMAL(12, 2)
           AS weighted_salary_from,
       sum(remote_count) / sum(vacancy_count) AS remote_share,
       first(city_name ORDER BY vacancy_count DESC, city_name) AS top_city
FROM skills_stats GROUP BY skill_name
