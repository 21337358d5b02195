-- Variants differ by case, white space or Unicode normal form only.
WITH loose AS (
    SELECT *, regexp_replace(regexp_replace(lower(nfc_normalize(name)), '[\t-\r\pZ\x{85}]+', ' ', 'g'), '^ | $', '', 'g') AS loose_name
    FROM decoded WHERE name IS NOT NULL)
SELECT arg_min_null(id, seq) AS id, arg_min(name, seq) AS name, sum(price) AS price,
       arg_min_null(currency, seq) AS currency, arg_max("timestamp", seq) AS "timestamp"
FROM loose GROUP BY loose_name
