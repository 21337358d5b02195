WITH committed AS (SELECT DISTINCT g.batch_id, g.key FROM group_store g JOIN commit_times USING (batch_id)),
first_seen AS (SELECT key, min(batch_id) AS batch_id FROM committed GROUP BY key)
SELECT c.batch_id, count(*) AS keys_touched,
       (SELECT count(*) FROM first_seen f WHERE f.batch_id = c.batch_id) AS new_keys
FROM committed c GROUP BY c.batch_id
