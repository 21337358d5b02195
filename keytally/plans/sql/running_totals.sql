-- The running total of a name after each of its records.
SELECT seq, first_value(id) OVER w AS id, name, sum(price) OVER w AS price,
       first_value(currency) OVER w AS currency, "timestamp"
FROM decoded WHERE name IS NOT NULL
WINDOW w AS (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
