SELECT username, ('Shope_' || lpad(CAST(((((((((CAST(0 AS BIGINT) * 4294967296 + CAST(('0x' || substr(md5(coalesce(username, 'UNKNOWN')), 1, 8)) AS BIGINT)) % 99999) * 4294967296 + CAST(('0x' || substr(md5(coalesce(username, 'UNKNOWN')), 9, 8)) AS BIGINT)) % 99999) * 4294967296 + CAST(('0x' || substr(md5(coalesce(username, 'UNKNOWN')), 17, 8)) AS BIGINT)) % 99999) * 4294967296 + CAST(('0x' || substr(md5(coalesce(username, 'UNKNOWN')), 25, 8)) AS BIGINT)) % 99999) + 1 AS VARCHAR), 5, '0')) AS user_id
FROM (SELECT DISTINCT username_pembeli AS username FROM shopee_order_lines)
