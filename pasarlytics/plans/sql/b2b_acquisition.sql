WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, sum(spend) AS spend, min(order_ts) AS first_ts FROM o GROUP BY user_id)
SELECT strftime(first_ts, '%Y-%m') AS month, count(*) AS accounts FROM u WHERE spend >= 300000 GROUP BY 1
