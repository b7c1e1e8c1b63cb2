WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT coalesce(channel, 'Unknown') AS channel, count(DISTINCT order_id) AS orders,
             CAST(sum(spend) AS DECIMAL(28,2)) AS revenue FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY 1)
SELECT channel, orders, revenue, 100.0 * orders / sum(orders) OVER () AS order_share FROM c
