WITH done AS (SELECT batch_id, min(committed_at) AS committed_at FROM store_commits WHERE committed_at IS NOT NULL GROUP BY batch_id),
newest AS (
    SELECT o.batch_id, max(l.published_at) AS newest_published_at
    FROM store_offsets o JOIN purchase_log l ON l."partition" = o."partition" AND l."offset" BETWEEN o.first_offset AND o.last_offset
    GROUP BY o.batch_id)
SELECT batch_id, committed_at, newest_published_at,
       (epoch_us(committed_at) - epoch_us(newest_published_at)) / 1e6 AS lag_seconds
FROM done LEFT JOIN newest USING (batch_id)
