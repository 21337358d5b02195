-- Totals as if accepted elements were published (null currency reads as RUR).
SELECT first(id ORDER BY request_seq, pos) AS id, name, sum(price) AS price,
       first(coalesce(currency, 'RUR') ORDER BY request_seq, pos) AS currency,
       last("timestamp" ORDER BY request_seq, pos) AS "timestamp"
FROM bound WHERE name IS NOT NULL GROUP BY name
