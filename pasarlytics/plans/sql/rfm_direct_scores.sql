WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND username IS NOT NULL),
p AS (SELECT username,
        CAST(floor(date_diff('microsecond', max(order_ts), (SELECT max(order_ts) FROM o) + INTERVAL 1 DAY) / 86400000000.0) AS INTEGER) AS recency,
        count(DISTINCT order_id) AS frequency, CAST(sum(spend) AS DECIMAL(28,2)) AS monetary,
        last(user_id ORDER BY order_ts, order_id, user_id NULLS FIRST, channel NULLS FIRST) AS user_id,
        arg_max(order_id, (order_ts, order_id)) AS last_order_id,
        last(channel ORDER BY order_ts, order_id, user_id NULLS FIRST, channel NULLS FIRST) AS last_channel,
        max(order_ts) AS last_order_ts
      FROM o GROUP BY username),
k AS (SELECT * FROM p WHERE monetary > 0),
rk AS (SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, username) AS rr,
         row_number() OVER (ORDER BY frequency, username) AS fr,
         row_number() OVER (ORDER BY monetary, username) AS mr FROM k),
sc AS (SELECT *,
         6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) AS r_score,
         greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) AS f_score,
         greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) AS m_score FROM rk WHERE n >= 10),
qs AS (SELECT *, r_score AS r, round_even((f_score + m_score) / 2.0, 0) AS fm FROM sc)
SELECT username, recency, frequency, monetary, user_id, last_order_id, last_channel, last_order_ts,
       CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CASE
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
      ELSE 'Uncategorized' END AS segment
FROM qs
