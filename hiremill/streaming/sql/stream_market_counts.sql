-- uses: loadable_postings
SELECT published_at::DATE AS published_on, coalesce(city, 'Unknown') AS city_name,
       count(*) AS postings, count(DISTINCT company) AS employers,
       count(nullif(remote_possible, false)) AS remote_count,
       count(nullif(remote_possible, true)) AS office_count
FROM loadable_postings WHERE published_at IS NOT NULL GROUP BY ALL
