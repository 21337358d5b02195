-- Records, currencies by first arrival, price changes and highest running total per name.
WITH r AS (
    SELECT name, seq, price, currency, lag(price) OVER w AS before, sum(price) OVER w AS total
    FROM decoded WHERE name IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING)),
c AS (SELECT name, currency, min(seq) AS seq FROM r GROUP BY name, currency)
SELECT name, count(*) AS records, (SELECT list(currency ORDER BY seq) FROM c WHERE c.name = r.name) AS currencies,
       count(*) FILTER (WHERE price <> before) AS price_changes, max(total) AS peak_price
FROM r GROUP BY name
