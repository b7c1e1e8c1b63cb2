WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, sum(spend) AS spend FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY user_id HAVING sum(spend) >= 300000)
SELECT count(*) AS accounts, CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS total_spend,
       coalesce(avg(CAST(spend AS DOUBLE)), 0) AS avg_spend, CAST(coalesce(max(spend), 0) AS DECIMAL(28,2)) AS max_spend,
       CAST(coalesce(min(spend), 0) AS DECIMAL(28,2)) AS min_spend FROM u
