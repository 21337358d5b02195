-- The store as of 2026-07-01 00:00:00 UTC.
SELECT key, arg_max(value, g.batch_id) AS value, max(g.batch_id) AS batch_id
FROM group_store g JOIN commit_times c USING (batch_id)
WHERE c.committed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY key
