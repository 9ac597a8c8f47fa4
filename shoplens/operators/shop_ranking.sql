-- Top 100 platform x shop groups by revenue with margin.
SELECT platform, shop_name, CAST(SUM(qty) AS DECIMAL(20,2)) AS qty,
       CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(20,2)) AS profit,
       CASE WHEN SUM(share_receivable) = 0 THEN 0.0
            ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(share_receivable) AS DOUBLE) * 100 END AS profit_rate
FROM order_lines WHERE ship_time >= TIMESTAMP '2025-03-01' AND ship_time < TIMESTAMP '2025-06-01'
GROUP BY platform, shop_name ORDER BY revenue DESC, platform, shop_name LIMIT 100
