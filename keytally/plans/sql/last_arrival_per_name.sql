SELECT name, last("timestamp" ORDER BY seq) AS "timestamp"
FROM decoded WHERE name IS NOT NULL GROUP BY name
