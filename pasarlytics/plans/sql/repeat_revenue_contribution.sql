WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, count(DISTINCT order_id) AS n, sum(spend) AS spend FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY user_id),
t AS (SELECT count(*) AS c_all, coalesce(sum(spend), 0) AS r_all FROM u),
k AS (SELECT 'one_time' AS buyer_type, count_if(n = 1) AS customers, coalesce(sum(spend) FILTER (WHERE n = 1), 0) AS revenue FROM u
      UNION ALL SELECT 'repeat', count_if(n >= 2), coalesce(sum(spend) FILTER (WHERE n >= 2), 0) FROM u
      UNION ALL SELECT 'total', count(*), coalesce(sum(spend), 0) FROM u)
SELECT buyer_type, customers, CASE WHEN c_all = 0 THEN 0.0 ELSE 100.0 * customers / c_all END AS customer_share,
       CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN customers = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / customers END AS revenue_per_customer,
       CASE WHEN r_all = 0 THEN 0.0 ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(r_all AS DOUBLE) END AS revenue_share
FROM k, t
