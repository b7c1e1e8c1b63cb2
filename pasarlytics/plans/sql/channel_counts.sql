SELECT channel, count(*) AS rows FROM merged_orders
WHERE order_ts IS NOT NULL AND channel IS NOT NULL GROUP BY channel
