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
  FROM o GROUP BY user_id),
c AS (SELECT * FROM rfm WHERE NOT is_b2b),
rk AS (SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency DESC, user_id) AS rr,
         row_number() OVER (ORDER BY frequency, user_id) AS fr,
         row_number() OVER (ORDER BY monetary, user_id) AS mr FROM c),
sc AS (SELECT *,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS f_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS m_score FROM rk),
qs AS (SELECT *, (f_score + m_score) / 2.0 AS fm_score, r_score AS r, round_even((f_score + m_score) / 2.0, 0) AS fm FROM sc),
seg AS (SELECT *, CASE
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
      ELSE 'Uncategorized' END AS segment FROM qs),
named AS (SELECT *, lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS buyer FROM merged_orders
          WHERE order_ts IS NOT NULL AND user_id IS NOT NULL AND coalesce(amount, 0) >= 0),
hits AS (SELECT record_id, max((order_ts, order_id, named.user_id)) AS h FROM feedback
         JOIN named ON named.buyer = lower(regexp_replace(feedback.username, '^\s+|\s+$', '', 'g')) AND buyer <> ''
           AND CAST(order_ts AS DATE) <= date GROUP BY record_id)
SELECT feedback.record_id, kind, h[3] AS user_id, h[2] AS order_id, h[1] AS order_ts,
       CAST(date_diff('day', CAST(h[1] AS DATE), date) AS INTEGER) AS days_since,
       CASE WHEN rfm.is_b2b THEN 'B2B' ELSE seg.segment END AS segment
FROM feedback LEFT JOIN hits ON hits.record_id = feedback.record_id LEFT JOIN rfm ON rfm.user_id = h[3] LEFT JOIN seg ON seg.user_id = h[3]
