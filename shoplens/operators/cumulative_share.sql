-- Running sum of positive revenue shares along the cockpit product ranking of 2025-03..05.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
t AS (SELECT COALESCE(SUM(share_receivable), 0) AS total FROM l),
g AS (SELECT product_no AS key, product_name AS name, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue
      FROM l GROUP BY 1, 2 ORDER BY revenue DESC, key, name LIMIT 30),
s AS (SELECT key, name, revenue,
             CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 END AS revenue_share
      FROM g, t)
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, key, name, revenue_share,
       SUM(GREATEST(revenue_share, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s WINDOW w AS (ORDER BY revenue DESC, key, name)
