-- Stored totals first, then the log's records by seq.
WITH base AS (
    SELECT value.id AS id, value.name AS name, value.price AS price, value.currency AS currency,
           value."timestamp" AS "timestamp", 0 AS g, NULL::BIGINT AS seq FROM current_entries),
recs AS (SELECT id, name, price, currency, "timestamp", 1 AS g, seq FROM decoded WHERE name IS NOT NULL),
u AS (SELECT * FROM base UNION ALL SELECT * FROM recs)
SELECT first(id ORDER BY g, seq) AS id, name, sum(price) AS price,
       first(currency ORDER BY g, seq) AS currency, last("timestamp" ORDER BY g, seq) AS "timestamp"
FROM u GROUP BY name
