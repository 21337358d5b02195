SELECT DISTINCT * FROM purchase_log
