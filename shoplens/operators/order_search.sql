-- Lines of 2025-01..06 whose product name, number or SKU contains 'hx00012' (any case), newest 200 first.
SELECT line_id, order_no, ship_time, product_no, product_name, sku_id, shop_name, share_receivable,
  CASE WHEN length(receiver_name) = 0 THEN '' WHEN length(receiver_name) = 1 THEN '*'
       ELSE substring(receiver_name, 1, 1) || '**' END AS receiver_name,
  CASE WHEN length(receiver_phone) = 0 THEN '' WHEN length(receiver_phone) < 7 THEN '***'
       ELSE substring(receiver_phone, 1, 3) || '****' || right(receiver_phone, 4) END AS receiver_phone,
  CASE WHEN length(receiver_address) = 0 THEN '' WHEN length(receiver_address) <= 6 THEN '***'
       ELSE substring(receiver_address, 1, 3) || '***' || right(receiver_address, 3) END AS receiver_address
FROM order_lines
WHERE ship_time >= TIMESTAMP '2025-01-01' AND ship_time < TIMESTAMP '2025-07-01'
  AND (product_name ILIKE '%hx00012%' OR product_no ILIKE '%hx00012%' OR sku_id ILIKE '%hx00012%')
ORDER BY ship_time DESC, line_id DESC LIMIT 200
