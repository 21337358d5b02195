-- Commit time per committed batch, and each key's current committed version.
commit_times AS (
    SELECT batch_id, min(committed_at) AS committed_at
    FROM store_commits WHERE committed_at IS NOT NULL GROUP BY batch_id
),
current_entries AS (
    SELECT key, arg_max(value, g.batch_id) AS value, max(g.batch_id) AS batch_id
    FROM group_store g JOIN commit_times c USING (batch_id)
    GROUP BY key
)
