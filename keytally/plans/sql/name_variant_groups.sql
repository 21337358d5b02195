-- Names that differ only by case, spacing (no-break spaces included) or Unicode normal form.
WITH per_name AS (SELECT name, count(*) AS records FROM decoded WHERE name IS NOT NULL GROUP BY name),
loose AS (
    SELECT name, records,
           regexp_replace(trim(regexp_replace(lower(nfc_normalize(name)), '[\t-\r\pZ\x{85}]+', ' ', 'g')), '^ | $', '', 'g') AS loose_name
    FROM per_name)
SELECT loose_name, list_sort(list(name)) AS variants, sum(records) AS records
FROM loose GROUP BY loose_name HAVING count(*) >= 2
