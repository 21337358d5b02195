-- Landed records that cannot be decoded, with the first reason that applies.
WITH r AS (
    SELECT DISTINCT seq, "partition", "offset", value, try(json(value)) AS j FROM purchase_log),
c AS (
    SELECT seq, "partition", "offset",
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(j, '$.price') IS NOT NULL AND json_type(j, '$.price') <> 'NULL' AND (
                     json_type(j, '$.price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                     OR NOT regexp_full_match(json_extract_string(j, '$.price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR NOT isfinite(TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE))) THEN 'bad_price'
                WHEN json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL' AND (
                     json_type(j, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                     OR NOT regexp_full_match(json_extract_string(j, '$.timestamp'), '[+-]?[0-9]+')
                     OR TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) IS NULL) THEN 'bad_timestamp'
           END AS reason
    FROM r)
SELECT seq, "partition", "offset", reason FROM c WHERE reason IS NOT NULL
