-- Headline KPIs of 2025-03-01..2025-05-31 and of the 92 days before, with changes.
WITH cur AS (
  SELECT CAST(COALESCE(SUM(share_receivable), 0) AS DECIMAL(20,2)) AS revenue,
         CAST(COALESCE(SUM(qty), 0) AS DECIMAL(20,2)) AS qty,
         CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2)) AS profit,
         COUNT(DISTINCT order_no) AS orders, COUNT(DISTINCT customer_no) AS customers,
         COUNT(DISTINCT product_no) AS products,
         COUNT(DISTINCT CASE WHEN profit < 0 THEN order_no END) AS loss_orders,
         COUNT(*) AS detail_rows, MAX(ship_time) AS latest_ship_time
  FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'),
prev AS (
  SELECT CAST(COALESCE(SUM(share_receivable), 0) AS DECIMAL(20,2)) AS previous_revenue,
         CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2)) AS previous_profit,
         COUNT(DISTINCT order_no) AS previous_orders
  FROM order_lines WHERE ship_time >= TIMESTAMP '2024-11-29' AND ship_time < TIMESTAMP '2025-03-01')
SELECT cur.*, prev.*,
  CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS profit_rate,
  CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / orders END AS avg_order_value,
  CASE WHEN previous_revenue = 0 THEN NULL
       ELSE CAST(revenue - previous_revenue AS DOUBLE) / ABS(CAST(previous_revenue AS DOUBLE)) * 100 END AS revenue_change_pct,
  CASE WHEN previous_profit = 0 THEN NULL
       ELSE CAST(profit - previous_profit AS DOUBLE) / ABS(CAST(previous_profit AS DOUBLE)) * 100 END AS profit_change_pct,
  CASE WHEN previous_orders = 0 THEN NULL
       ELSE CAST(orders - previous_orders AS DOUBLE) / ABS(CAST(previous_orders AS DOUBLE)) * 100 END AS orders_change_pct
FROM cur, prev
