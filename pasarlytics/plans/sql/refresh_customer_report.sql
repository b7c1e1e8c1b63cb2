WITH updated AS (
WITH sl AS (
  SELECT *, nullif(regexp_replace(no_pesanan, '^\s+|\s+$', '', 'g'), '') AS oid FROM shopee_order_lines),
sk AS (
  SELECT source_file, oid, source_row, coalesce(TRY_CAST(regexp_replace(jumlah, '^\s+|\s+$', '', 'g') AS BIGINT), 0) * coalesce(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(harga_awal, '^\s+|\s+$', '', 'g'), 'Rp', ''), '^\s+|\s+$', '', 'g'), '\.0$', ''), '[.,]', '', 'g') AS BIGINT), 0) AS line_value,
         waktu_pesanan_dibuat AS ts_raw, username_pembeli AS username, user_id AS uid
  FROM sl WHERE oid IS NOT NULL AND status_pembatalan_pengembalian IS NULL AND alasan_pembatalan IS NULL
    AND alasan_pengembalian IS NULL AND coalesce(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(total_pembayaran, '^\s+|\s+$', '', 'g'), 'Rp', ''), '^\s+|\s+$', '', 'g'), '\.0$', ''), '[.,]', '', 'g') AS BIGINT), 0) <> 0),
sd AS (
  SELECT source_file, oid, source_row, max(line_value) AS line_value,
         arg_min(ts_raw, (try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) IS NULL, ts_raw)) FILTER (WHERE ts_raw IS NOT NULL) AS ts_raw,
         min(username) AS username, min(uid) AS uid FROM sk GROUP BY source_file, oid, source_row),
so AS (
  SELECT source_file, oid AS order_id, sum(line_value) AS amount,
         arg_min(ts_raw, source_row) FILTER (WHERE ts_raw IS NOT NULL) AS ts_raw,
         arg_min(username, source_row) FILTER (WHERE username IS NOT NULL) AS username,
         arg_min(uid, source_row) FILTER (WHERE uid IS NOT NULL) AS uid
  FROM sd GROUP BY source_file, oid),
shopee AS (
  SELECT source_file, order_id, try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) AS order_ts, username,
         coalesce(uid, ('Shope_' || lpad(CAST(((((((((CAST(0 AS BIGINT) * 4294967296 + CAST(('0x' || substr(md5(username), 1, 8)) AS BIGINT)) % 99999) * 4294967296 + CAST(('0x' || substr(md5(username), 9, 8)) AS BIGINT)) % 99999) * 4294967296 + CAST(('0x' || substr(md5(username), 17, 8)) AS BIGINT)) % 99999) * 4294967296 + CAST(('0x' || substr(md5(username), 25, 8)) AS BIGINT)) % 99999) + 1 AS VARCHAR), 5, '0'))) AS user_id, CAST(amount AS DECIMAL(18,2)) AS amount, 'Shopee' AS channel
  FROM so WHERE try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) IS NOT NULL AND username IS NOT NULL AND amount > 0),
tl AS (
  SELECT *, nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS oid FROM tiktok_order_lines),
tk AS (
  SELECT source_file, oid, source_row, coalesce(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) * coalesce(TRY_CAST(regexp_replace(sku_unit_original_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) AS line_value,
         created_time AS ts_raw, buyer_username AS username, coalesce(buyer_username, 'KOSONG') AS b_user,
         coalesce(province, 'KOSONG') AS b_prov, coalesce(regency_and_city, 'KOSONG') AS b_city
  FROM tl WHERE oid IS NOT NULL AND cancelation_return_type IS NULL),
tb AS (
  SELECT source_file, b_user, b_prov, b_city,
         row_number() OVER (PARTITION BY source_file ORDER BY min(source_row)) AS buyer_no
  FROM tk GROUP BY source_file, b_user, b_prov, b_city),
tn AS (SELECT tk.*, 'TikTok_' || lpad(CAST(tb.buyer_no AS VARCHAR), 5, '0') AS uid
       FROM tk JOIN tb USING (source_file, b_user, b_prov, b_city)),
tto AS (
  SELECT source_file, oid AS order_id, sum(line_value) AS amount,
         arg_min(ts_raw, (source_row, try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NULL, ts_raw)) FILTER (WHERE ts_raw IS NOT NULL) AS ts_raw,
         arg_min(username, (source_row, username)) FILTER (WHERE username IS NOT NULL) AS username,
         arg_min(uid, (source_row, uid)) AS user_id
  FROM tn GROUP BY source_file, oid),
tiktok AS (
  SELECT source_file, order_id, try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS order_ts, username, user_id,
         CAST(amount AS DECIMAL(18,2)) AS amount, 'TikTok' AS channel
  FROM tto WHERE try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NOT NULL AND username IS NOT NULL AND amount > 0),
wa AS (
  SELECT source_file, source_row, nullif(regexp_replace(no_pesanan, '^\s+|\s+$', '', 'g'), '') AS order_id,
         try_strptime(regexp_replace(waktu_pesanan_dibuat, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y']) AS order_ts, username_pembeli AS username, user_id,
         CAST(coalesce(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(total_harga_produk, '^\s+|\s+$', '', 'g'), 'Rp', ''), '^\s+|\s+$', '', 'g'), '\.0$', ''), '[.,]', '', 'g') AS BIGINT), 0) AS DECIMAL(18,2)) AS amount, 'WhatsApp' AS channel
  FROM whatsapp_orders),
whatsapp AS (SELECT * FROM wa WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND username IS NOT NULL AND amount <> 0),
batch AS (
  SELECT order_id, order_ts, username, user_id, amount, channel FROM shopee UNION ALL SELECT order_id, order_ts, username, user_id, amount, channel FROM tiktok UNION ALL SELECT order_id, order_ts, username, user_id, amount, channel FROM whatsapp),
stored AS (SELECT order_id, order_ts, username, user_id, amount, channel FROM merged_orders WHERE order_ts IS NOT NULL)
SELECT * FROM stored
UNION ALL
SELECT * FROM batch WHERE order_id NOT IN (SELECT order_id FROM merged_orders)
),
o AS (SELECT *, coalesce(amount, 0) AS spend FROM updated WHERE order_ts IS NOT NULL AND user_id IS NOT NULL),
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
up AS (SELECT user_id, count(DISTINCT order_id) AS uploaded_orders FROM updated
       WHERE order_id NOT IN (SELECT order_id FROM merged_orders) GROUP BY user_id)
SELECT rfm.user_id, rfm.username, rfm.recency, rfm.frequency, rfm.monetary, rfm.is_b2b,
       CASE WHEN rfm.is_b2b THEN 'B2B' ELSE seg.segment END AS segment, coalesce(uploaded_orders, 0) AS uploaded_orders
FROM rfm LEFT JOIN seg ON seg.user_id = rfm.user_id LEFT JOIN up ON up.user_id = rfm.user_id
