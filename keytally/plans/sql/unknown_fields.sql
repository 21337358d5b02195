WITH acc AS (
    SELECT e.request_seq, e.pos, e.e FROM req_elements e JOIN classified c USING (request_seq)
    WHERE c.reason IS NULL AND c.n > 0),
f AS (SELECT DISTINCT request_seq, pos, unnest(json_keys(e)) AS field FROM acc)
SELECT field, count(*) AS elements, count(DISTINCT request_seq) AS requests
FROM f WHERE field NOT IN ('id', 'name', 'price', 'currency', 'timestamp')
GROUP BY field
