-- The 200 newest lines of the range with receivers masked by code points.
SELECT line_id, order_no, ship_time, shop_name, platform, product_no, product_name, qty, share_receivable, profit,
  CASE WHEN length(receiver_name) = 0 THEN '' WHEN length(receiver_name) = 1 THEN '*'
       ELSE substring(receiver_name, 1, 1) || '**' END AS receiver_name,
  CASE WHEN length(receiver_phone) = 0 THEN '' WHEN length(receiver_phone) < 7 THEN '***'
       ELSE substring(receiver_phone, 1, 3) || '****' || right(receiver_phone, 4) END AS receiver_phone,
  CASE WHEN length(receiver_address) = 0 THEN '' WHEN length(receiver_address) <= 6 THEN '***'
       ELSE substring(receiver_address, 1, 3) || '***' || right(receiver_address, 3) END AS receiver_address
FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'
ORDER BY ship_time DESC, line_id DESC LIMIT 200
