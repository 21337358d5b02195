SELECT name, count(*) AS records FROM decoded WHERE name IS NOT NULL GROUP BY name
