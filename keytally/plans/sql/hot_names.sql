-- The 20 names with the most records; ties by name in byte order.
WITH counts AS (SELECT name, count(*) AS records FROM decoded WHERE name IS NOT NULL GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY records DESC, name COLLATE "binary") AS INTEGER) AS rank,
       name, records, records / (SELECT sum(records) FROM counts) AS share
FROM counts ORDER BY records DESC, name COLLATE "binary" LIMIT 20
