-- Province x platform groups of 2025-01..06 by revenue with profit, orders, margin and revenue share; 120 rows.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-01-01' AND ship_time < TIMESTAMP '2025-07-01'),
t AS (SELECT COALESCE(SUM(share_receivable), 0) AS total FROM l)
SELECT province, platform, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(profit) AS DECIMAL(20,2)) AS profit, COUNT(DISTINCT order_no) AS orders,
       CASE WHEN SUM(share_receivable) = 0 THEN 0.0
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate,
       CASE WHEN MAX(t.total) = 0 THEN 0.0
            ELSE CAST(SUM(share_receivable) AS DOUBLE) / CAST(MAX(t.total) AS DOUBLE) * 100 END AS revenue_share
FROM l, t GROUP BY province, platform ORDER BY revenue DESC, province, platform LIMIT 120
