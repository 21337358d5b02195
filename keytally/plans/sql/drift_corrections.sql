WITH ranges AS (
    SELECT * FROM store_offsets
    WHERE batch_id IN (SELECT batch_id FROM store_commits WHERE committed_at IS NOT NULL)),
spans AS (SELECT "partition", min(first_offset) AS low, max(last_offset) AS high FROM ranges GROUP BY "partition"),
seen AS (
    SELECT d.name, d.price, (
        SELECT count(*) FROM ranges r
        WHERE r."partition" = d."partition" AND d."offset" BETWEEN r.first_offset AND r.last_offset) AS reads
    FROM decoded d JOIN spans s ON s."partition" = d."partition" AND d."offset" BETWEEN s.low AND s.high)
SELECT name, count(*) FILTER (reads = 0) AS missed, sum(greatest(reads - 1, 0)) AS repeated, sum(price * (1 - reads)) AS correction
FROM seen WHERE name IS NOT NULL AND reads <> 1 GROUP BY name
