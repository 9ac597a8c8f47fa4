-- KPI card row ('*') and the eight product x classification groups with most revenue.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
card AS (SELECT '*' AS product_no, '*' AS product_classification,
                CAST(COALESCE(SUM(share_receivable), 0) AS DECIMAL(20,2)) AS revenue,
                CAST(COALESCE(SUM(qty), 0) AS DECIMAL(20,2)) AS qty,
                CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2)) AS profit, COUNT(DISTINCT order_no) AS orders FROM l),
top AS (SELECT product_no, product_classification, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
               CAST(SUM(qty) AS DECIMAL(20,2)) AS qty, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
               COUNT(DISTINCT order_no) AS orders
        FROM l GROUP BY ALL ORDER BY revenue DESC, product_no, product_classification LIMIT 8)
SELECT *, CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS profit_rate
FROM (SELECT * FROM card UNION ALL SELECT * FROM top)
