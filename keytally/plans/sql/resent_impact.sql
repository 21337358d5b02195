WITH accepted AS (
    SELECT p.request_seq, p.body FROM purchase_requests p JOIN classified c USING (request_seq)
    WHERE c.reason IS NULL AND c.n > 0),
firsts AS (SELECT body, min(request_seq) AS original FROM accepted GROUP BY body),
resent AS (SELECT request_seq FROM accepted JOIN firsts USING (body) WHERE request_seq > original)
SELECT name, count(DISTINCT request_seq) AS requests, count(*) AS records, sum(price) AS price
FROM bound JOIN resent USING (request_seq) WHERE name IS NOT NULL GROUP BY name
