SELECT seq, name AS key,
       {'id': id, 'name': name, 'price': price, 'currency': currency, 'timestamp': "timestamp"} AS value
FROM decoded
