-- Per name: first id and currency by seq, summed price, last timestamp by seq.
SELECT first(id ORDER BY seq) AS id, name, sum(price) AS price,
       first(currency ORDER BY seq) AS currency, last("timestamp" ORDER BY seq) AS "timestamp"
FROM decoded WHERE name IS NOT NULL GROUP BY name
