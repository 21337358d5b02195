-- Stored totals, then the records behind the last offset that a committed batch read in each partition.
WITH last_read AS (
    SELECT "partition", arg_max(last_offset, batch_id) AS last_offset
    FROM store_offsets JOIN commit_times USING (batch_id) GROUP BY "partition"),
base AS (
    SELECT value.id AS id, key AS name, coalesce(value.price, 0.0) AS price, value.currency AS currency,
           value."timestamp" AS "timestamp", 0 AS g, NULL::BIGINT AS seq FROM current_entries),
recs AS (
    SELECT id, name, price, currency, "timestamp", 1 AS g, seq FROM decoded LEFT JOIN last_read USING ("partition")
    WHERE name IS NOT NULL AND CASE WHEN last_offset IS NULL THEN published_at >= (SELECT min(started_at) FROM app_runs)
                                    ELSE "offset" > last_offset END),
u AS (SELECT * FROM base UNION ALL SELECT * FROM recs)
SELECT first(id ORDER BY g, seq) AS id, name, sum(price) AS price,
       first(currency ORDER BY g, seq) AS currency, last("timestamp" ORDER BY g, seq) AS "timestamp"
FROM u GROUP BY name
