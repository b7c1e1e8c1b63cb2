WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
led AS (
  SELECT user_id,
    coalesce(sum(spend) FILTER (WHERE order_ts < TIMESTAMP '2024-01-01'), 0) AS spend_before,
    coalesce(sum(spend) FILTER (WHERE order_ts < TIMESTAMP '2024-07-01'), 0) AS spend_through,
    coalesce(sum(spend) FILTER (WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01'), 0) AS spend_in,
    count(DISTINCT order_id) FILTER (WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01') AS orders_in,
    max(order_ts) FILTER (WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01') AS last_in,
    arg_min(username, (order_ts, order_id, username)) FILTER (WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' AND username IS NOT NULL) AS username_in,
    count(DISTINCT order_id) AS orders_all, sum(spend) AS spend_all, max(order_ts) AS last_all, min(order_ts) AS first_ts,
    arg_min(username, (order_ts, order_id, username)) FILTER (WHERE username IS NOT NULL) AS username_all
  FROM o GROUP BY user_id),
act AS (
  SELECT user_id, username_in AS username,
    CAST(floor(date_diff('microsecond', last_in, TIMESTAMP '2024-07-01') / 86400000000.0) AS INTEGER) AS recency,
    orders_in AS frequency, CAST(spend_in AS DECIMAL(28,2)) AS monetary,
    CAST(spend_before AS DECIMAL(28,2)) AS spend_before, CAST(spend_through AS DECIMAL(28,2)) AS spend_through,
    CAST(first_ts AS DATE) AS first_date, orders_in >= 2 AS is_repeat,
    CASE WHEN spend_before < 300000 THEN 'new' ELSE 'existing' END AS account_type
  FROM led WHERE last_in IS NOT NULL AND spend_through >= 300000)
SELECT * FROM act
