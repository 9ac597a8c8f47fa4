-- Cockpit totals of the range; margin null when there are no lines.
SELECT CAST(COALESCE(SUM(share_receivable), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(qty), 0) AS DECIMAL(20,2)) AS qty, CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2)) AS profit,
       COUNT(DISTINCT order_no) AS orders, COUNT(DISTINCT customer_no) AS customers,
       COUNT(DISTINCT product_no) AS products,
       CASE WHEN COUNT(DISTINCT order_no) = 0 THEN 0.0
            ELSE CAST(COALESCE(SUM(share_receivable), 0) AS DOUBLE) / COUNT(DISTINCT order_no) END AS avg_order_value,
       CASE WHEN COUNT(*) = 0 THEN NULL WHEN SUM(share_receivable) = 0 THEN 0.0
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'
