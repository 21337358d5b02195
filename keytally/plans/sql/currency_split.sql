SELECT name, currency, sum(price) AS price, count(*) AS records
FROM decoded WHERE name IS NOT NULL GROUP BY name, currency
