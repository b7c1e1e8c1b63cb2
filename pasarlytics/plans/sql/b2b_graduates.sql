WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
bo AS (SELECT * FROM o WHERE order_ts < TIMESTAMP '2024-09-01'),
brfm AS (
  SELECT user_id,
    arg_min(username, (order_ts, order_id, username)) FILTER (WHERE username IS NOT NULL) AS username,
    CAST(floor(date_diff('microsecond', max(order_ts), (SELECT max(order_ts) FROM bo) + INTERVAL 1 DAY) / 86400000000.0) AS INTEGER) AS recency,
    count(DISTINCT order_id) AS frequency,
    CAST(sum(spend) AS DECIMAL(28,2)) AS monetary,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
    arg_max(order_id, (order_ts, order_id)) AS last_order_id,
    arg_max(channel, (order_ts, order_id, channel)) FILTER (WHERE channel IS NOT NULL) AS last_channel,
    sum(spend) >= 300000 AS is_b2b
  FROM bo GROUP BY user_id),
bc AS (SELECT * FROM brfm WHERE NOT is_b2b),
brk AS (SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency DESC, user_id) AS rr,
         row_number() OVER (ORDER BY frequency, user_id) AS fr,
         row_number() OVER (ORDER BY monetary, user_id) AS mr FROM bc),
bsc AS (SELECT *,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS f_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS m_score FROM brk),
bqs AS (SELECT *, (f_score + m_score) / 2.0 AS fm_score, r_score AS r, round_even((f_score + m_score) / 2.0, 0) AS fm FROM bsc),
bseg AS (SELECT *, CASE
      WHEN r >= 4 AND fm >= 4 THEN 'Champions'
      WHEN r >= 2 AND fm >= 3 THEN 'Loyal Customers'
      WHEN r >= 3 AND fm BETWEEN 1 AND 3 THEN 'Potential Loyalist'
      WHEN r >= 4 AND fm <= 1 THEN 'Recent Customers'
      WHEN r IN (3, 4) AND fm <= 1 THEN 'Promising'
      WHEN r IN (2, 3) AND fm IN (2, 3) THEN 'Customers Needing Attention'
      WHEN r IN (2, 3) AND fm <= 2 THEN 'About To Sleep'
      WHEN r <= 1 AND fm >= 4 THEN 'Can''t Lose Them'
      WHEN r <= 2 AND fm >= 2 THEN 'At Risk'
      WHEN r IN (1, 2) AND fm IN (1, 2) THEN 'Hibernating'
      WHEN r <= 1 AND fm <= 1 THEN 'Lost'
      ELSE 'Uncategorized' END AS segment FROM bqs),
led AS (
  SELECT user_id, sum(spend) AS spend_all,
    coalesce(sum(spend) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01'), 0) AS spend_through,
    count(DISTINCT order_id) FILTER (WHERE order_ts < TIMESTAMP '2024-10-01') AS orders_through,
    count(DISTINCT order_id) FILTER (WHERE order_ts >= TIMESTAMP '2024-09-01' AND order_ts < TIMESTAMP '2024-10-01') AS orders_e,
    sum(spend) FILTER (WHERE order_ts >= TIMESTAMP '2024-09-01' AND order_ts < TIMESTAMP '2024-10-01') AS revenue_e,
    arg_min(username, (order_ts, order_id, username)) FILTER (WHERE order_ts >= TIMESTAMP '2024-09-01'
        AND order_ts < TIMESTAMP '2024-10-01' AND username IS NOT NULL) AS username_e
  FROM o GROUP BY user_id)
SELECT b.user_id, b.segment AS base_segment, CAST(l.spend_through AS DECIMAL(28,2)) AS spend
FROM bseg b JOIN led l ON b.user_id = l.user_id WHERE l.spend_through >= 300000
