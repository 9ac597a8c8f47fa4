-- Top 30 categories by revenue with distinct products and margin.
SELECT category, CAST(SUM(qty) AS DECIMAL(20,2)) AS qty, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(cost) AS DECIMAL(20,2)) AS cost, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
       COUNT(DISTINCT product_no) AS product_count,
       CASE WHEN SUM(share_receivable) = 0 THEN 0.0
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'
GROUP BY category ORDER BY revenue DESC, category LIMIT 30
