-- Twelve platforms of 2025-05 with most revenue, shares of the month's company revenue.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-05-01' AND ship_time < TIMESTAMP '2025-06-01'),
t AS (SELECT SUM(share_receivable) AS total FROM l)
SELECT platform, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
       COUNT(DISTINCT order_no) AS orders,
       CASE WHEN MAX(t.total) = 0 OR MAX(t.total) IS NULL THEN 0.0
            ELSE CAST(SUM(share_receivable) AS DOUBLE) / CAST(MAX(t.total) AS DOUBLE) * 100 END AS revenue_share
FROM l, t GROUP BY platform ORDER BY revenue DESC, platform LIMIT 12
