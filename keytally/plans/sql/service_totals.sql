-- Log records since the first start by seq, then accepted request elements
-- in (request_seq, pos) order, a null currency reading as RUR.
WITH u AS (
    SELECT id, name, price, currency, "timestamp", 0 AS g, seq AS a, 0 AS b FROM decoded
    WHERE published_at >= (SELECT min(started_at) FROM app_runs)
    UNION ALL
    SELECT id, name, price, coalesce(currency, 'RUR'), "timestamp", 1 AS g, request_seq AS a, pos AS b FROM bound)
SELECT first(id ORDER BY g, a, b) AS id, name, sum(price) AS price,
       first(currency ORDER BY g, a, b) AS currency, last("timestamp" ORDER BY g, a, b) AS "timestamp"
FROM u WHERE name IS NOT NULL GROUP BY name
