-- Bar lengths of the product (top 100) and category (top 30) rankings of 2025-03..05.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
p AS (SELECT product_no, product_name, category, product_classification, SUM(share_receivable) AS revenue,
             SUM(profit) AS profit FROM l GROUP BY ALL
      ORDER BY revenue DESC, product_no, product_name, category, product_classification LIMIT 100),
c AS (SELECT category, SUM(share_receivable) AS revenue, SUM(profit) AS profit FROM l GROUP BY 1
      ORDER BY revenue DESC, category LIMIT 30)
SELECT 'product' AS ranking, product_no, product_name, category, product_classification,
       CASE WHEN MAX(revenue) OVER () = 0 THEN 0.0
            ELSE CAST(revenue AS DOUBLE) / CAST(MAX(revenue) OVER () AS DOUBLE) * 100 END AS revenue_pct,
       GREATEST(-100.0, LEAST(100.0, CASE WHEN revenue = 0 THEN 0.0
            ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END)) AS profit_pct,
       false AS profit_negative
FROM p
UNION ALL
SELECT 'category', NULL, NULL, category, NULL,
       CASE WHEN MAX(revenue) OVER () = 0 THEN 0.0
            ELSE CAST(revenue AS DOUBLE) / CAST(MAX(revenue) OVER () AS DOUBLE) * 100 END,
       CASE WHEN MAX(ABS(profit)) OVER () = 0 THEN 0.0
            ELSE CAST(ABS(profit) AS DOUBLE) / CAST(MAX(ABS(profit)) OVER () AS DOUBLE) * 100 END,
       profit < 0
FROM c
