SELECT count(*) AS rows, CAST(min(order_ts) AS DATE) AS first_date, CAST(max(order_ts) AS DATE) AS last_date,
       count(DISTINCT user_id) AS customers
FROM merged_orders WHERE order_ts IS NOT NULL
