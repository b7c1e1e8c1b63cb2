WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, count(DISTINCT order_id) AS n, bool_or(order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01') AS active
      FROM o WHERE order_ts < TIMESTAMP '2024-07-01' GROUP BY user_id),
g AS (SELECT count_if(active) AS buyers, count_if(active AND n >= 2) AS repeat_buyers FROM u)
SELECT buyers, repeat_buyers, CASE WHEN buyers = 0 THEN 0.0 ELSE 100.0 * repeat_buyers / buyers END AS repeat_rate FROM g
