-- Risk list of 2025-03..05 by product number, classification and shop; orders per product and shop from the lines.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
g AS (SELECT product_no, MAX(product_name) AS product_name, product_classification, shop_name,
             CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue, CAST(SUM(qty) AS DECIMAL(20,2)) AS qty,
             CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
             CASE WHEN SUM(share_receivable) = 0 THEN 0.0
                  ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
      FROM l GROUP BY product_no, product_classification, shop_name),
top AS (SELECT * FROM g WHERE profit < 0 OR profit_rate < 10
        ORDER BY profit, revenue DESC, product_no, product_classification, shop_name LIMIT 20),
o AS (SELECT product_no, shop_name, COUNT(DISTINCT order_no) AS orders FROM l GROUP BY 1, 2)
SELECT top.product_no, product_name, product_classification, top.shop_name, revenue, qty, profit,
       COALESCE(o.orders, 0) AS orders, profit_rate
FROM top LEFT JOIN o ON o.product_no = top.product_no AND o.shop_name = top.shop_name
