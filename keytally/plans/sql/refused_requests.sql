SELECT request_seq, reason FROM classified WHERE reason IS NOT NULL
