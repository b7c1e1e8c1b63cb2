WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, count(*) AS n, sum(spend) AS spend FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY user_id),
g AS (SELECT coalesce(sum(n), 0) AS rows, count(*) AS customers, coalesce(sum(spend), 0) AS revenue,
             count_if(spend >= 300000) AS b2b FROM u)
SELECT rows, customers, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN rows = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / rows END AS avg_order_value,
       customers - b2b AS b2c_customers, b2b AS b2b_customers,
       CASE WHEN customers = 0 THEN 0.0 ELSE 100.0 * (customers - b2b) / customers END AS b2c_share,
       CASE WHEN customers = 0 THEN 0.0 ELSE 100.0 * b2b / customers END AS b2b_share
FROM g
