-- Products sold under two or more names, one row per name.
WITH n AS (SELECT product_no, product_name, MIN(ship_time) AS first_ship_time, MAX(ship_time) AS last_ship_time,
                  COUNT(*) AS lines FROM order_lines GROUP BY 1, 2)
SELECT * FROM n WHERE product_no IN (SELECT product_no FROM n GROUP BY 1 HAVING COUNT(*) >= 2)
