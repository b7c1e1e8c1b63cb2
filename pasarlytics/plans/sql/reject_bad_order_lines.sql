WITH s AS (
  SELECT 'Shopee' AS channel, source_file, source_row, nullif(regexp_replace(no_pesanan, '^\s+|\s+$', '', 'g'), '') AS order_id,
    CASE WHEN nullif(regexp_replace(no_pesanan, '^\s+|\s+$', '', 'g'), '') IS NULL THEN 'missing_order_id'
         WHEN status_pembatalan_pengembalian IS NOT NULL OR alasan_pembatalan IS NOT NULL OR alasan_pengembalian IS NOT NULL THEN 'cancelled'
         WHEN coalesce(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(total_pembayaran, '^\s+|\s+$', '', 'g'), 'Rp', ''), '^\s+|\s+$', '', 'g'), '\.0$', ''), '[.,]', '', 'g') AS BIGINT), 0) = 0 THEN 'unpaid' END AS reason
  FROM shopee_order_lines),
t AS (
  SELECT 'TikTok' AS channel, source_file, source_row, nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS order_id,
    CASE WHEN nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') IS NULL THEN 'missing_order_id'
         WHEN cancelation_return_type IS NOT NULL THEN 'cancelled' END AS reason
  FROM tiktok_order_lines)
SELECT * FROM s WHERE reason IS NOT NULL UNION ALL SELECT * FROM t WHERE reason IS NOT NULL
