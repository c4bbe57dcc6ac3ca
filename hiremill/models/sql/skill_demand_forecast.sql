-- uses: skill_sets
WITH demand AS (
    SELECT skill_name, (published_at::DATE - DATE '2025-12-29') // 7 AS week, count(*) AS n
    FROM vacancies JOIN skill_sets USING (vacancy_id)
    WHERE published_at::DATE BETWEEN DATE '2025-12-29' AND DATE '2026-06-28' GROUP BY ALL),
lines AS (
    SELECT skill_name, sum(n)::BIGINT AS history_count, regr_slope(coalesce(n, 0), week) AS rise,
           regr_intercept(coalesce(n, 0), week) AS base, unnest([26, 27, 28, 29]) AS ahead
    FROM (SELECT skill_name, unnest(range(26)) AS week FROM demand GROUP BY skill_name)
    LEFT JOIN demand USING (skill_name, week) GROUP BY skill_name)
SELECT skill_name, DATE '2025-12-29' + 7 * ahead AS week_start, history_count,
       round(rise, 4) AS slope, round(greatest(base + rise * ahead, 0), 4) AS forecast
FROM lines
