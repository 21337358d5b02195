SELECT seq, "partition", "offset", id, name, price, currency, "timestamp" FROM decoded
