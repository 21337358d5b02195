SELECT request_seq, CAST(n AS INTEGER) AS elements FROM classified WHERE n > 0
