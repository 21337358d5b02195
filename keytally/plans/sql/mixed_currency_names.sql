SELECT name, list_sort(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL)) AS currencies,
       count(*) AS records
FROM decoded WHERE name IS NOT NULL GROUP BY name
HAVING count(DISTINCT currency) >= 2
