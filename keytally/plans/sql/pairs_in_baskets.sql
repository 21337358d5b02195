-- Names that share at least two baskets and 1 in 1,000 of all; re-sent requests are no baskets.
WITH accepted AS (
    SELECT p.request_seq, p.body FROM purchase_requests p JOIN classified c USING (request_seq)
    WHERE c.reason IS NULL AND c.n > 0),
firsts AS (SELECT body, min(request_seq) AS original FROM accepted GROUP BY body),
resent AS (SELECT request_seq FROM accepted JOIN firsts USING (body) WHERE request_seq > original),
items AS (SELECT DISTINCT request_seq, name FROM bound
    WHERE name IS NOT NULL AND request_seq NOT IN (SELECT request_seq FROM resent)),
total AS (SELECT count(DISTINCT request_seq) AS n FROM items),
counts AS (SELECT name, count(*) AS n FROM items GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS baskets,
       count(*) * any_value(total.n)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.request_seq = b.request_seq AND a.name < b.name
JOIN counts x ON x.name = a.name JOIN counts y ON y.name = b.name, total
GROUP BY a.name, b.name HAVING count(*) >= 2 AND count(*) * 1000 >= any_value(total.n)
