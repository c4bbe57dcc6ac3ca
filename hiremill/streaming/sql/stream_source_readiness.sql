SELECT time_bucket(INTERVAL 15 MINUTE, started_at) AS period_start, count(*) AS runs,
       count(*) FILTER (run_state = 'failed') AS failed_runs,
       count(*) FILTER (succeeded AND source = 'flat_board') AS flat_successes,
       count(*) FILTER (succeeded AND source = 'sheet') AS sheet_successes,
       flat_successes > 0 AND sheet_successes > 0 AS both_ready
FROM (SELECT *, run_state = 'success' AND task_state = 'success' AS succeeded FROM load_runs)
GROUP BY period_start
