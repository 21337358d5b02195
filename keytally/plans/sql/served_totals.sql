-- Each purchase with its name's row in the highest batch committed by its publication.
SELECT d.seq, d.name, d.price, max(c.batch_id) AS total_batch_id, arg_max(g.value.price, c.batch_id) AS total_price
FROM decoded d LEFT JOIN (group_store g JOIN commit_times c USING (batch_id)) ON g.key = d.name AND c.committed_at <= d.published_at
GROUP BY d.seq, d.name, d.price
