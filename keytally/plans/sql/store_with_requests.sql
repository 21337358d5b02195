-- Stored totals first, then accepted request elements in (request_seq, pos) order.
WITH base AS (
    SELECT value.id AS id, value.name AS name, value.price AS price, value.currency AS currency,
           value."timestamp" AS "timestamp", 0 AS g, NULL::BIGINT AS r, NULL::INTEGER AS p FROM current_entries),
recs AS (SELECT id, name, price, coalesce(currency, 'RUR') AS currency, "timestamp", 1 AS g, request_seq AS r, pos AS p
         FROM bound WHERE name IS NOT NULL),
u AS (SELECT * FROM base UNION ALL SELECT * FROM recs)
SELECT first(id ORDER BY g, r, p) AS id, name, sum(price) AS price,
       first(currency ORDER BY g, r, p) AS currency, last("timestamp" ORDER BY g, r, p) AS "timestamp"
FROM u GROUP BY name
