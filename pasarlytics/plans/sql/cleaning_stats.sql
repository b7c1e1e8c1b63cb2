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
ex AS (SELECT source_file, order_id, order_ts, username, user_id, amount, channel FROM shopee UNION ALL SELECT source_file, order_id, order_ts, username, user_id, amount, channel FROM tiktok),
rebuilt AS (
  SELECT order_id, arg_max(order_ts, (CASE channel WHEN 'Shopee' THEN 0 WHEN 'TikTok' THEN 1 ELSE 2 END, source_file)) AS order_ts,
         arg_max(username, (CASE channel WHEN 'Shopee' THEN 0 WHEN 'TikTok' THEN 1 ELSE 2 END, source_file)) AS username,
         arg_max(user_id, (CASE channel WHEN 'Shopee' THEN 0 WHEN 'TikTok' THEN 1 ELSE 2 END, source_file)) AS user_id,
         arg_max(amount, (CASE channel WHEN 'Shopee' THEN 0 WHEN 'TikTok' THEN 1 ELSE 2 END, source_file)) AS amount,
         arg_max(channel, (CASE channel WHEN 'Shopee' THEN 0 WHEN 'TikTok' THEN 1 ELSE 2 END, source_file)) AS channel
  FROM ex GROUP BY order_id),
b AS (SELECT count(*) AS total_rows, count_if(order_ts IS NULL) AS null_time, count_if(username IS NULL) AS null_username,
             count_if(amount = 0 OR amount IS NULL) AS zero_amount, count(*) - count(DISTINCT order_id) AS duplicate_ids FROM ex),
a AS (SELECT count(*) AS total_rows, count_if(order_ts IS NULL) AS null_time, count_if(username IS NULL) AS null_username,
             count_if(amount = 0 OR amount IS NULL) AS zero_amount, count(*) - count(DISTINCT order_id) AS duplicate_ids FROM rebuilt)
SELECT 'total_rows' AS metric, b.total_rows AS before, a.total_rows AS after, b.total_rows - a.total_rows AS removed FROM a, b
UNION ALL SELECT 'null_time', b.null_time, a.null_time, b.null_time - a.null_time FROM a, b
UNION ALL SELECT 'null_username', b.null_username, a.null_username, b.null_username - a.null_username FROM a, b
UNION ALL SELECT 'zero_amount', b.zero_amount, a.zero_amount, b.zero_amount - a.zero_amount FROM a, b
UNION ALL SELECT 'duplicate_ids', b.duplicate_ids, a.duplicate_ids, b.duplicate_ids - a.duplicate_ids FROM a, b
