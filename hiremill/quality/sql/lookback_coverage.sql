-- uses: classified_lines
SELECT source, lookback_days::INT AS lookback_days,
       count(*) FILTER (delay <= lookback_days) AS caught,
       count(*) FILTER (delay > lookback_days) AS missed, caught / count(*) AS coverage
FROM (SELECT source, min(ds) - min(published_at)::DATE AS delay, unnest(range(31)) AS lookback_days
      FROM classified_lines WHERE id <> '' AND published_at IS NOT NULL GROUP BY source, id)
GROUP BY source, lookback_days
