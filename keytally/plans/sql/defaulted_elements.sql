SELECT request_seq, pos, id, name, price, currency FROM bound
