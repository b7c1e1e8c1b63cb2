SELECT order_id, order_ts, username, user_id, amount, channel FROM merged_orders
WHERE order_ts IS NOT NULL AND channel = 'Shopee' AND regexp_matches(username, 'manis', 'i')
  AND order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01'
