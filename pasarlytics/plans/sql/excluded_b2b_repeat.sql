WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
led AS (
  SELECT user_id, sum(spend) AS spend_all,
    coalesce(sum(spend) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01'), 0) AS spend_through,
    count(DISTINCT order_id) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01') AS orders_through,
    count(DISTINCT order_id) FILTER (WHERE order_ts >= TIMESTAMP '2024-09-01' AND order_ts < TIMESTAMP '2024-10-01') AS orders_e,
    sum(spend) FILTER (WHERE order_ts >= TIMESTAMP '2024-09-01' AND order_ts < TIMESTAMP '2024-10-01') AS revenue_e,
    arg_min(username, (order_ts, order_id, username)) FILTER (WHERE order_ts >= TIMESTAMP '2024-09-01'
        AND order_ts < TIMESTAMP '2024-10-01' AND username IS NOT NULL) AS username_e
  FROM o GROUP BY user_id)
SELECT count_if(orders_e > 0 AND spend_through >= 300000 AND orders_through >= 2) AS buyers FROM led
