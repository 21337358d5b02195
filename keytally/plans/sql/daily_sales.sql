SELECT CAST(make_timestamp(epoch_us(published_at)) AS DATE) AS day, currency, count(*) AS records, sum(price) AS price
FROM decoded GROUP BY 1, 2
