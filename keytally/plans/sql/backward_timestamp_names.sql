SELECT name, last("timestamp" ORDER BY seq) AS kept_timestamp, max("timestamp") AS max_timestamp
FROM decoded WHERE name IS NOT NULL GROUP BY name
HAVING last("timestamp" ORDER BY seq) < max("timestamp")
