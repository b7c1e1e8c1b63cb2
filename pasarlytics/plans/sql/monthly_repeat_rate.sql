WITH o AS (SELECT *, coalesce(amount, 0) AS spend FROM merged_orders WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', order_ts) AS m FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01'),
buyers AS (SELECT DISTINCT date_trunc('month', order_ts) AS m, user_id FROM o WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01'),
hist AS (SELECT b.m, b.user_id,
                (SELECT count(DISTINCT order_id) FROM o h WHERE h.user_id = b.user_id AND h.order_ts < b.m + INTERVAL 1 MONTH) AS n,
                (SELECT sum(spend) FROM o h WHERE h.user_id = b.user_id AND h.order_ts < b.m + INTERVAL 1 MONTH) AS s
         FROM buyers b)
SELECT strftime(m, '%Y-%m') AS month, count(*) AS buyers, count_if(n < 2) AS new_buyers,
       count_if(n >= 2) AS repeat_buyers, count_if(n >= 2 AND s < 300000) AS repeat_b2c,
       count_if(n >= 2 AND s >= 300000) AS repeat_b2b,
       round_even(100.0 * count_if(n >= 2) / count(*), 2) AS repeat_rate
FROM hist GROUP BY m
