WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(order_ts)), max(order_ts), INTERVAL 1 MONTH)) AS m FROM o),
snap AS (SELECT m, max(order_ts) + INTERVAL 1 DAY AS s FROM months JOIN o ON order_ts < m + INTERVAL 1 MONTH GROUP BY m),
rfm AS (
  SELECT m, user_id, CAST(floor(date_diff('microsecond', max(order_ts), any_value(s)) / 86400000000.0) AS INTEGER) AS recency,
    count(DISTINCT order_id) AS frequency, sum(spend) AS monetary
  FROM snap JOIN o ON order_ts < m + INTERVAL 1 MONTH GROUP BY m, user_id),
rk AS (SELECT *, count(*) OVER (PARTITION BY m) AS n,
         row_number() OVER (PARTITION BY m ORDER BY recency DESC, user_id) AS rr,
         row_number() OVER (PARTITION BY m ORDER BY frequency, user_id) AS fr,
         row_number() OVER (PARTITION BY m ORDER BY monetary, user_id) AS mr FROM rfm WHERE monetary < 300000),
qs AS (SELECT m, user_id, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r,
         round_even((CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END
                   + CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END) / 2.0, 0) AS fm FROM rk),
seg AS (SELECT m, user_id, CASE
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
      ELSE 'Uncategorized' END AS segment FROM qs
  UNION ALL SELECT m, user_id, 'B2B' FROM rfm WHERE monetary >= 300000),
runs AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY m) - row_number() OVER (PARTITION BY user_id, segment ORDER BY m) AS run FROM seg),
spells AS (SELECT user_id, segment, min(m) AS a, max(m) AS b, count(*) AS months FROM runs GROUP BY user_id, segment, run)
SELECT user_id, segment, strftime(a, '%Y-%m') AS from_month, strftime(b, '%Y-%m') AS to_month, CAST(months AS INTEGER) AS months,
       lag(segment) OVER (PARTITION BY user_id ORDER BY a) AS previous_segment
FROM spells
