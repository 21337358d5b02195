WITH acc AS (
    SELECT p.request_seq, p.body FROM purchase_requests p JOIN classified c USING (request_seq)
    WHERE c.reason IS NULL AND c.n > 0),
firsts AS (SELECT body, min(request_seq) AS original_request_seq FROM acc GROUP BY body)
SELECT a.request_seq, f.original_request_seq FROM acc a JOIN firsts f USING (body)
WHERE a.request_seq > f.original_request_seq
