-- Decoded records published at or after the application's first start.
SELECT seq, "partition", "offset", id, name, price, currency, "timestamp" FROM decoded
WHERE published_at >= (SELECT min(started_at) FROM app_runs)
