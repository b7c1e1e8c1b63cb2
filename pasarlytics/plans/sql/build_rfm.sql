WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
rfm AS (
  SELECT user_id,
    arg_min(username, (order_ts, order_id, username)) FILTER (WHERE username IS NOT NULL) AS username,
    CAST(floor(date_diff('microsecond', max(order_ts), (SELECT max(order_ts) FROM o) + INTERVAL 1 DAY) / 86400000000.0) AS INTEGER) AS recency,
    count(DISTINCT order_id) AS frequency,
    CAST(sum(spend) AS DECIMAL(28,2)) AS monetary,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
    arg_max(order_id, (order_ts, order_id)) AS last_order_id,
    arg_max(channel, (order_ts, order_id, channel)) FILTER (WHERE channel IS NOT NULL) AS last_channel,
    sum(spend) >= 300000 AS is_b2b
  FROM o GROUP BY user_id)
SELECT * FROM rfm
