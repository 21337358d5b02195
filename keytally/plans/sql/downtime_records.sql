WITH gaps AS (
    SELECT r.run_id, r.stopped_at,
           (SELECT min(n.started_at) FROM app_runs n WHERE n.started_at > r.stopped_at) AS next_started_at
    FROM app_runs r WHERE r.stopped_at IS NOT NULL)
SELECT g.run_id, g.stopped_at, g.next_started_at,
       (SELECT count(DISTINCT seq) FROM purchase_log l
        WHERE l.published_at >= g.stopped_at AND l.published_at < g.next_started_at) AS records
FROM gaps g WHERE g.next_started_at IS NOT NULL
