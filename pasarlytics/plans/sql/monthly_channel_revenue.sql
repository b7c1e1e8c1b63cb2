WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL)
SELECT strftime(order_ts, '%Y-%m') AS month, channel, CAST(sum(spend) AS DECIMAL(28,2)) AS revenue
FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' AND channel IS NOT NULL GROUP BY 1, 2
