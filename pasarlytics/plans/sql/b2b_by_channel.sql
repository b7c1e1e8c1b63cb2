WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, sum(spend) AS spend,
             arg_max(channel, (order_ts, order_id, channel)) FILTER (WHERE channel IS NOT NULL) AS channel
      FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY user_id HAVING sum(spend) >= 300000)
SELECT channel, count(*) AS accounts, CAST(round_even(sum(spend), 0) AS DECIMAL(28,0)) AS total_spend,
       CAST(round_even(avg(spend), 0) AS DECIMAL(28,0)) AS avg_spend,
       CAST(round_even(max(spend), 0) AS DECIMAL(28,0)) AS max_spend,
       CAST(round_even(min(spend), 0) AS DECIMAL(28,0)) AS min_spend
FROM u WHERE channel IS NOT NULL GROUP BY channel
