-- Change rows of batches committed after 2026-09-01 00:00:00 UTC.
SELECT g.batch_id, g.key, g.value
FROM group_store g JOIN commit_times c USING (batch_id)
WHERE c.committed_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
