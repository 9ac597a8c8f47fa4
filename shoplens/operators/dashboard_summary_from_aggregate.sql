-- KPIs of 2025-05 from the monthly company aggregate, compared with 2025-04; a missing month counts as zeros.
WITH m AS (
  SELECT date_trunc('month', ship_time)::DATE AS stat_month, SUM(share_receivable) AS revenue, SUM(qty) AS qty,
         SUM(profit) AS profit, COUNT(DISTINCT order_no) AS orders, COUNT(DISTINCT customer_no) AS customers,
         COUNT(DISTINCT product_no) AS products, COUNT(DISTINCT CASE WHEN profit < 0 THEN order_no END) AS loss_orders,
         COUNT(*) AS detail_rows, MAX(ship_time) AS latest_ship_time
  FROM order_lines WHERE ship_time >= TIMESTAMP '2025-04-01' AND ship_time < TIMESTAMP '2025-06-01' GROUP BY 1),
s AS (
  SELECT CAST(COALESCE(MAX(revenue) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS DECIMAL(20,2)) AS revenue,
         CAST(COALESCE(MAX(qty) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS DECIMAL(20,2)) AS qty,
         CAST(COALESCE(MAX(profit) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS DECIMAL(20,2)) AS profit,
         COALESCE(MAX(orders) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS orders,
         COALESCE(MAX(customers) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS customers,
         COALESCE(MAX(products) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS products,
         COALESCE(MAX(loss_orders) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS loss_orders,
         COALESCE(MAX(detail_rows) FILTER (WHERE stat_month = DATE '2025-05-01'), 0) AS detail_rows,
         MAX(latest_ship_time) FILTER (WHERE stat_month = DATE '2025-05-01') AS latest_ship_time,
         CAST(COALESCE(MAX(revenue) FILTER (WHERE stat_month = DATE '2025-04-01'), 0) AS DECIMAL(20,2)) AS previous_revenue,
         CAST(COALESCE(MAX(profit) FILTER (WHERE stat_month = DATE '2025-04-01'), 0) AS DECIMAL(20,2)) AS previous_profit,
         COALESCE(MAX(orders) FILTER (WHERE stat_month = DATE '2025-04-01'), 0) AS previous_orders
  FROM m)
SELECT *,
  CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS profit_rate,
  CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / orders END AS avg_order_value,
  CASE WHEN previous_revenue = 0 THEN NULL
       ELSE CAST(revenue - previous_revenue AS DOUBLE) / ABS(CAST(previous_revenue AS DOUBLE)) * 100 END AS revenue_change_pct,
  CASE WHEN previous_profit = 0 THEN NULL
       ELSE CAST(profit - previous_profit AS DOUBLE) / ABS(CAST(previous_profit AS DOUBLE)) * 100 END AS profit_change_pct,
  CASE WHEN previous_orders = 0 THEN NULL
       ELSE CAST(orders - previous_orders AS DOUBLE) / ABS(CAST(previous_orders AS DOUBLE)) * 100 END AS orders_change_pct
FROM s
