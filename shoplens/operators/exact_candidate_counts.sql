-- The 30 products of 2025-03..05 with most revenue, with exact distinct orders and customers.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01')
SELECT product_no, MAX(product_name) AS product_name, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue,
       COUNT(DISTINCT order_no) AS orders, COUNT(DISTINCT customer_no) AS customers
FROM l GROUP BY product_no ORDER BY revenue DESC, product_no LIMIT 30
