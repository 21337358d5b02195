SELECT name, sum(price) AS price FROM decoded WHERE name IS NOT NULL GROUP BY name
