-- uses: vacancy_details
SELECT *, remote_count / nullif(remote_count + office_count, 0) AS remote_share,
       sum(remote_count) OVER recent / nullif(sum(remote_count + office_count) OVER recent, 0)
           AS moving_share
FROM (SELECT city_name, date_trunc('week', published_at)::DATE AS week_start,
             count(nullif(remote_possible, false)) AS remote_count,
             count(nullif(remote_possible, true)) AS office_count
      FROM vacancy_details WHERE published_at IS NOT NULL GROUP BY ALL)
WINDOW recent AS (PARTITION BY city_name ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING)
