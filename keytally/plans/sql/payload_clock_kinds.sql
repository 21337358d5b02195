-- Payload timestamps against publication time, by kind.
WITH k AS (
    SELECT name,
           CASE WHEN "timestamp" = 0 THEN 'zero'
                WHEN abs("timestamp") < 100000000000 THEN 'seconds'
                WHEN "timestamp" > epoch_us(published_at) // 1000 + 3600000 THEN 'future'
                WHEN "timestamp" < epoch_us(published_at) // 1000 - 604800000 THEN 'late_week'
                WHEN "timestamp" < epoch_us(published_at) // 1000 - 3600000 THEN 'late_hour'
                ELSE 'on_time' END AS kind
    FROM decoded)
SELECT kind, count(*) AS records, count(DISTINCT name) AS names FROM k GROUP BY kind
