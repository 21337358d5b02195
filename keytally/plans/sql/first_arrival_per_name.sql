SELECT name, first(id ORDER BY seq) AS id, first(currency ORDER BY seq) AS currency
FROM decoded WHERE name IS NOT NULL GROUP BY name
