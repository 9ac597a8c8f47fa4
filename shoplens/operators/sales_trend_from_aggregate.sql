-- Daily revenue, profit and orders of 2025-05.
SELECT strftime(ship_time, '%Y-%m-%d') AS period, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(profit) AS DECIMAL(20,2)) AS profit, COUNT(DISTINCT order_no) AS orders
FROM order_lines WHERE ship_time >= TIMESTAMP '2025-05-01' AND ship_time < TIMESTAMP '2025-06-01'
GROUP BY 1 ORDER BY 1
