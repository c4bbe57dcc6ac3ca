SELECT source, ds, count(*) AS runs, count(*) FILTER (run_state = 'failed') AS failed_runs,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written,
       coalesce(sum(rows_failed), 0)::BIGINT AS rows_failed,
       coalesce(sum(rows_failed), 0) = 0 AND failed_runs = 0 AS success,
       coalesce(sum(rows_written) FILTER (is_timed) / sum(duration_seconds) FILTER (is_timed), 0)
           AS rows_per_second,
       last(details ORDER BY started_at, run_id) FILTER (details <> '') AS last_error
FROM (SELECT *, isfinite(duration_seconds) AND duration_seconds > 0 AS is_timed FROM load_runs)
GROUP BY source, ds
