-- uses: skill_sets
WITH RECURSIVE everything AS (SELECT count(DISTINCT vacancy_id) AS n FROM skill_sets),
held(vacancy_id, bundle) AS (
    SELECT vacancy_id, [skill_name] FROM skill_sets
    UNION ALL
    SELECT vacancy_id, list_append(bundle, skill_name) FROM held JOIN skill_sets USING (vacancy_id)
    WHERE skill_name > bundle[-1] AND len(bundle) < 4
    QUALIFY count(*) OVER (PARTITION BY bundle, skill_name)
            >= greatest(5, (SELECT n / 500 FROM everything)))
SELECT bundle, len(bundle)::INT AS size, count(*) AS baskets,
       count(*) / (SELECT n FROM everything) AS support
FROM held WHERE len(bundle) > 1 GROUP BY bundle
