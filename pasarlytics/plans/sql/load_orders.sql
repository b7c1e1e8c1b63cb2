SELECT order_id, order_ts, username, user_id, amount, channel FROM merged_orders WHERE order_ts IS NOT NULL
