-- Twenty product x shop groups losing money or under 10 % margin, worst profit first.
WITH g AS (
  SELECT product_no, product_name, product_classification, shop_name,
         CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue, CAST(SUM(qty) AS DECIMAL(20,2)) AS qty,
         CAST(SUM(profit) AS DECIMAL(20,2)) AS profit, COUNT(DISTINCT order_no) AS orders,
         CASE WHEN SUM(share_receivable) = 0 THEN 0.0
              ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
  FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'
  GROUP BY ALL)
SELECT * FROM g WHERE profit < 0 OR profit_rate < 10
ORDER BY profit, revenue DESC, product_no, product_name, product_classification, shop_name LIMIT 20
