-- Eight product groups with most revenue, margin and share of all revenue in range.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
g AS (SELECT product_no, product_name, category, product_classification,
             CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue, CAST(SUM(qty) AS DECIMAL(20,2)) AS qty,
             CAST(SUM(profit) AS DECIMAL(20,2)) AS profit
      FROM l GROUP BY ALL),
t AS (SELECT COALESCE(SUM(share_receivable), 0) AS total FROM l)
SELECT product_no, product_name, category, product_classification, revenue, qty, profit,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS profit_rate,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 END AS revenue_share
FROM g, t ORDER BY revenue DESC, product_no, product_name, category, product_classification LIMIT 8
