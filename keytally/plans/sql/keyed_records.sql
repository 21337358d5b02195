SELECT seq, name AS key, id, name, price, currency, "timestamp" FROM decoded
