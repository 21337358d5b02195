SELECT value.id AS id, value.name AS name, value.price AS price, value.currency AS currency,
       value."timestamp" AS "timestamp"
FROM current_entries
