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
  FROM so WHERE try_strptime(regexp_replace(ts_raw, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) IS NOT NULL AND username IS NOT NULL AND amount > 0)
SELECT * FROM shopee
