-- Top 30 groups by revenue of each cockpit dimension in 2025-03..05, with revenue share.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
x AS (
  SELECT 'product' AS dimension, product_no AS key, product_name AS name, * FROM l UNION ALL
  SELECT 'shop', shop_name, shop_name, * FROM l UNION ALL
  SELECT 'platform', platform, platform, * FROM l UNION ALL
  SELECT 'category', category, category, * FROM l UNION ALL
  SELECT 'product_classification', product_classification, product_classification, * FROM l UNION ALL
  SELECT 'province', province, province, * FROM l),
g AS (SELECT dimension, key, name, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
             CAST(SUM(qty) AS DECIMAL(20,2)) AS qty, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
             COUNT(DISTINCT order_no) AS orders, COUNT(DISTINCT customer_no) AS customers,
             CASE WHEN SUM(share_receivable) = 0 THEN 0.0
                  ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
      FROM x GROUP BY 1, 2, 3),
t AS (SELECT COALESCE(SUM(share_receivable), 0) AS total FROM l),
r AS (SELECT g.*, row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, key, name) AS rk FROM g)
SELECT dimension, key, name, revenue, qty, profit, orders, customers, profit_rate,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 END AS revenue_share
FROM r, t WHERE rk <= 30
