-- Monthly cockpit trend of 2023-01-01..2025-12-31, first 36 months.
SELECT strftime(ship_time, '%Y-%m') AS month, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(qty) AS DECIMAL(20,2)) AS qty, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
       COUNT(DISTINCT order_no) AS orders,
       CASE WHEN SUM(share_receivable) = 0 THEN 0.0
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
FROM order_lines WHERE ship_time >= TIMESTAMP '2023-01-01' AND ship_time < TIMESTAMP '2026-01-01'
GROUP BY 1 ORDER BY 1 LIMIT 36
