-- Per partition: first offset published at or after the first start, and
-- how many distinct offsets come before it.
WITH t AS (SELECT min(started_at) AS first_start FROM app_runs),
starts AS (
    SELECT "partition", min("offset") FILTER (WHERE published_at >= (SELECT first_start FROM t)) AS start_offset
    FROM purchase_log GROUP BY "partition")
SELECT s."partition", s.start_offset,
       count(DISTINCT l."offset") FILTER (WHERE s.start_offset IS NULL OR l."offset" < s.start_offset) AS skipped
FROM starts s JOIN purchase_log l USING ("partition")
GROUP BY s."partition", s.start_offset
