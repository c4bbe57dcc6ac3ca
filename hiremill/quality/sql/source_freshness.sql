WITH past AS (SELECT * FROM load_runs WHERE started_at <= TIMESTAMP '2026-06-30 02:30:00'),
latest AS (
    SELECT DISTINCT ON (source) source, run_id, started_at FROM past WHERE run_state = 'success'
    ORDER BY started_at DESC, run_id DESC)
SELECT source, run_id, started_at,
       CASE WHEN started_at IS NULL THEN 'missing'
            WHEN started_at >= TIMESTAMP '2026-06-30 02:15:00' THEN 'fresh' ELSE 'stale'
       END AS status,
       (SELECT count(*) FROM past
        WHERE past.source = known.source AND run_state = 'failed'
          AND coalesce(past.started_at > latest.started_at, true)) AS failures_since
FROM (SELECT DISTINCT source FROM load_runs) AS known LEFT JOIN latest USING (source)
