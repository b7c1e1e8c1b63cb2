WITH o AS (
  SELECT user_id, order_id, coalesce(amount, 0) AS spend, lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS buyer
  FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
named AS (SELECT * FROM o WHERE buyer <> ''),
per_buyer AS (SELECT user_id, buyer, sum(spend) AS spend FROM named GROUP BY user_id, buyer),
per_id AS (SELECT user_id, count(DISTINCT order_id) AS orders FROM named GROUP BY user_id)
SELECT user_id, count(*) AS buyers, any_value(orders) AS orders, CAST(sum(spend) AS DECIMAL(28,2)) AS monetary,
       CAST(max(spend) AS DECIMAL(28,2)) AS top_buyer_spend, sum(spend) >= 300000 AND max(spend) < 300000 AS false_b2b
FROM per_buyer JOIN per_id USING (user_id) GROUP BY user_id HAVING count(*) >= 2
