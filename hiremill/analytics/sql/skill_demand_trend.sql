-- uses: skill_sets
WITH demand AS (
    SELECT skill_name, month, count(*) AS vacancy_count, count(*) / max(in_month) AS share
    FROM (SELECT vacancy_id, date_trunc('month', published_at)::DATE AS month,
                 count(*) OVER (PARTITION BY month) AS in_month
          FROM vacancies WHERE published_at IS NOT NULL)
    JOIN skill_sets USING (vacancy_id) GROUP BY skill_name, month)
SELECT this.*, coalesce(earlier.vacancy_count, 0) AS previous_count,
       (this.vacancy_count - earlier.vacancy_count) / earlier.vacancy_count AS growth
FROM demand AS this LEFT JOIN demand AS earlier
  ON earlier.skill_name = this.skill_name AND earlier.month = this.month - INTERVAL 1 MONTH
