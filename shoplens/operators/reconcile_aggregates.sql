-- Per month: the fact's revenue and lines against the product and company aggregates built from it.
WITH f AS (SELECT date_trunc('month', ship_time)::DATE AS stat_month, CAST(SUM(share_receivable) AS DECIMAL(20,2)) AS r,
                  COUNT(*) AS n FROM order_lines GROUP BY 1),
a AS (SELECT * FROM f WHERE stat_month >= DATE '2000-01-01'),
span AS (SELECT unnest(generate_series(MIN(stat_month), MAX(stat_month), INTERVAL 1 MONTH))::DATE AS stat_month FROM a),
d AS (SELECT span.stat_month, COALESCE(a.r, 0) AS r, COALESCE(a.n, 0) AS n FROM span LEFT JOIN a USING (stat_month)),
m AS (SELECT stat_month FROM f UNION SELECT stat_month FROM d)
SELECT m.stat_month, COALESCE(f.r, 0)::DECIMAL(20,2) AS fact_revenue, COALESCE(f.n, 0) AS fact_rows,
       COALESCE(a.r, 0)::DECIMAL(20,2) AS product_revenue, COALESCE(a.n, 0) AS product_rows,
       COALESCE(d.r, 0)::DECIMAL(20,2) AS dashboard_revenue, COALESCE(d.n, 0) AS dashboard_rows,
       COALESCE(f.r, 0) = COALESCE(a.r, 0) AND COALESCE(f.r, 0) = COALESCE(d.r, 0)
         AND COALESCE(f.n, 0) = COALESCE(a.n, 0) AND COALESCE(f.n, 0) = COALESCE(d.n, 0) AS ok
FROM m LEFT JOIN f USING (stat_month) LEFT JOIN a USING (stat_month) LEFT JOIN d USING (stat_month)
