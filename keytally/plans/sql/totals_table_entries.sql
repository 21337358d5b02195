-- The totals table as key and purchase-shaped value.
SELECT name AS key,
       {'id': first(id ORDER BY seq), 'name': name, 'price': sum(price),
        'currency': first(currency ORDER BY seq), 'timestamp': last("timestamp" ORDER BY seq)} AS value
FROM decoded WHERE name IS NOT NULL GROUP BY name
