SELECT "partition", count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM purchase_log GROUP BY "partition"
