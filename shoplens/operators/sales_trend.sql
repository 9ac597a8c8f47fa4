-- Revenue, profit and orders by month (the 92-day default range is longer than 62 days).
SELECT strftime(ship_time, '%Y-%m') AS period,
       CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
       COUNT(DISTINCT order_no) AS orders
FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'
GROUP BY 1 ORDER BY 1 LIMIT 400
