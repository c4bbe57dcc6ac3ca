WITH successes AS (
    SELECT *, CASE WHEN task_state = 'success' THEN 'ready'
                   WHEN task_state IN ('failed', 'skipped', 'running') THEN 'failed' END AS status
    FROM load_runs WHERE run_state = 'success'),
taken AS (
    SELECT c.run_id, c.finished_at AS checked_at,
           last(r ORDER BY r.started_at, r.run_id) FILTER (r.source = 'flat_board') AS flat,
           last(r ORDER BY r.started_at, r.run_id) FILTER (r.source = 'sheet') AS sheet
    FROM successes AS c LEFT JOIN successes AS r
      ON r.started_at BETWEEN c.finished_at - INTERVAL 15 MINUTE AND c.finished_at
    WHERE c.source = 'flat_board' AND c.finished_at IS NOT NULL GROUP BY ALL)
SELECT run_id, checked_at, coalesce(flat.status, 'waiting') AS flat_status,
       coalesce(sheet.status, 'waiting') AS sheet_status, sheet.run_id AS sheet_run_id,
       flat_status = 'ready' AND sheet_status = 'ready' AS gate_open
FROM taken
