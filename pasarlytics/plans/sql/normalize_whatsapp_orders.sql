WITH wa AS (
  SELECT source_file, source_row, nullif(regexp_replace(no_pesanan, '^\s+|\s+$', '', 'g'), '') AS order_id,
         try_strptime(regexp_replace(waktu_pesanan_dibuat, '^\s+|\s+$', '', 'g'), ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y']) AS order_ts, username_pembeli AS username, user_id,
         CAST(coalesce(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(total_harga_produk, '^\s+|\s+$', '', 'g'), 'Rp', ''), '^\s+|\s+$', '', 'g'), '\.0$', ''), '[.,]', '', 'g') AS BIGINT), 0) AS DECIMAL(18,2)) AS amount, 'WhatsApp' AS channel
  FROM whatsapp_orders),
whatsapp AS (SELECT * FROM wa WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND username IS NOT NULL AND amount <> 0)
SELECT source_file, order_id, order_ts, username, user_id, amount, channel FROM whatsapp
