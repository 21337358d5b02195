SELECT batch_id, count(*) AS attempts,
       arg_min(run_id, committed_at) FILTER (WHERE committed_at IS NOT NULL) AS committed_run_id,
       list_sort(list(DISTINCT run_id)) AS runs
FROM (SELECT DISTINCT * FROM store_commits)
GROUP BY batch_id HAVING count(*) >= 2
