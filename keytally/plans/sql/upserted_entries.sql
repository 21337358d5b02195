-- Snapshot as of 2026-09-01 upserted with later committed changes; higher batch wins.
WITH base AS (
    SELECT key, arg_max(value, g.batch_id) AS value, max(g.batch_id) AS batch_id
    FROM group_store g JOIN commit_times c USING (batch_id)
    WHERE c.committed_at <= TIMESTAMPTZ '2026-09-01 00:00:00+00' GROUP BY key),
changes AS (
    SELECT g.key, g.value, g.batch_id
    FROM group_store g JOIN commit_times c USING (batch_id)
    WHERE c.committed_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'),
u AS (SELECT * FROM base UNION ALL SELECT * FROM changes)
SELECT key, arg_max(value, batch_id) AS value, max(batch_id) AS batch_id FROM u GROUP BY key
