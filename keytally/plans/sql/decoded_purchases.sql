-- One decoded purchase per distinct log position (copies share seq).
decoded AS (
    SELECT seq, "partition", "offset",
           json_extract_string(value, '$.id') AS id,
           json_extract_string(value, '$.name') AS name,
           coalesce(CAST(json_extract_string(value, '$.price') AS DOUBLE), 0.0) AS price,
           CASE WHEN json_type(value, '$.currency') IS NULL THEN 'RUR'
                ELSE json_extract_string(value, '$.currency') END AS currency,
           CASE WHEN json_type(value, '$.timestamp') IS NULL THEN epoch_us(published_at) // 1000
                WHEN json_type(value, '$.timestamp') = 'NULL' THEN 0
                ELSE CAST(json_extract_string(value, '$.timestamp') AS BIGINT) END AS "timestamp",
           published_at
    FROM (SELECT DISTINCT * FROM purchase_log)
)
