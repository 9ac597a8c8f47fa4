-- The first 30 province x platform groups of 2025-01..06 as labelled revenue-share points.
WITH l AS (SELECT * FROM order_lines WHERE ship_time >= TIMESTAMP '2025-01-01' AND ship_time < TIMESTAMP '2025-07-01'),
t AS (SELECT COALESCE(SUM(share_receivable), 0) AS total FROM l),
g AS (SELECT province, platform, SUM(share_receivable) AS revenue,
             CASE WHEN MAX(t.total) = 0 THEN 0.0
                  ELSE CAST(SUM(share_receivable) AS DOUBLE) / CAST(MAX(t.total) AS DOUBLE) * 100 END AS share
      FROM l, t GROUP BY province, platform)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, province, platform) AS INTEGER) AS position,
       COALESCE(NULLIF(province, ''), '未分类') || ' / ' || COALESCE(NULLIF(platform, ''), '未分类') AS label,
       share AS value
FROM g ORDER BY revenue DESC, province, platform LIMIT 30
