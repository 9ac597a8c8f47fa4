-- Rows written per aggregate table and month by a full rebuild.
WITH l AS (SELECT *, date_trunc('month', ship_time)::DATE AS stat_month FROM order_lines
           WHERE ship_time >= TIMESTAMP '2000-01-01'),
span AS (SELECT unnest(generate_series(MIN(stat_month), MAX(stat_month), INTERVAL 1 MONTH))::DATE AS stat_month FROM l)
SELECT 'product_monthly' AS table_name, stat_month, COUNT(*) AS rows FROM (
  SELECT DISTINCT stat_month, dept, platform, shop_name, category, product_classification, product_no FROM l) GROUP BY 2
UNION ALL
SELECT 'dashboard_monthly', stat_month, 1 FROM span
UNION ALL
SELECT 'dashboard_daily', stat_month, COUNT(DISTINCT CAST(ship_time AS DATE)) FROM l GROUP BY 2
UNION ALL
SELECT 'platform_monthly', stat_month, COUNT(DISTINCT platform) FROM l GROUP BY 2
