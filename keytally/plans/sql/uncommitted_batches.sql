SELECT g.batch_id, count(DISTINCT g.key) AS "rows",
       (SELECT count(DISTINCT run_id) FROM store_commits s WHERE s.batch_id = g.batch_id) AS attempts
FROM group_store g
WHERE g.batch_id NOT IN (SELECT batch_id FROM commit_times)
GROUP BY g.batch_id
