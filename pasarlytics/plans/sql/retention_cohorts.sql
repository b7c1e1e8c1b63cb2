WITH o AS (SELECT user_id, date_trunc('month', order_ts) AS m, coalesce(amount, 0) AS spend FROM merged_orders
           WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(m) AS c FROM o GROUP BY user_id),
sizes AS (SELECT c, count(*) AS customers FROM f GROUP BY c),
grid AS (SELECT c, customers, unnest(generate_series(c, (SELECT max(m) FROM o), INTERVAL 1 MONTH)) AS m FROM sizes),
per AS (SELECT c, m, count(DISTINCT user_id) AS active, sum(spend) AS revenue FROM o JOIN f USING (user_id) GROUP BY c, m)
SELECT strftime(grid.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', grid.c, grid.m) AS INTEGER) AS months_since, customers,
       coalesce(active, 0) AS active, 100.0 * coalesce(active, 0) / customers AS retention,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY grid.c ORDER BY grid.m) AS DOUBLE) / customers AS revenue_per_customer
FROM grid LEFT JOIN per ON per.c = grid.c AND per.m = grid.m
