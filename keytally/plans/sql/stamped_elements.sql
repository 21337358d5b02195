SELECT request_seq, pos, "timestamp" FROM bound
