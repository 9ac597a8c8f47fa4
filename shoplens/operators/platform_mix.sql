-- Twelve platforms with most revenue and their share of all revenue in range.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
g AS (SELECT platform, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
             CAST(SUM(profit) AS DECIMAL(20,2)) AS profit, COUNT(DISTINCT order_no) AS orders
      FROM l GROUP BY platform),
t AS (SELECT COALESCE(SUM(share_receivable), 0) AS total FROM l)
SELECT platform, revenue, profit, orders,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 END AS revenue_share
FROM g, t ORDER BY revenue DESC, platform LIMIT 12
