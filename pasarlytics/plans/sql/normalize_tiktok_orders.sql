WITH tl AS (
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
  FROM tto WHERE try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NOT NULL AND username IS NOT NULL AND amount > 0)
SELECT * FROM tiktok
