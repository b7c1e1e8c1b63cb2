SELECT strftime(order_ts, '%Y-%m') AS month, channel,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS revenue
FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
