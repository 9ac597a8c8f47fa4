WITH marked AS (
    SELECT *, ship_time >= TIMESTAMP '2023-10-01' AS now FROM order_lines
    WHERE ship_time >= TIMESTAMP '2023-07-01' AND ship_time < TIMESTAMP '2024-01-01'
), sums AS (  -- in hundredths
    SELECT product_no,
           coalesce(sum(qty * 100) FILTER (NOT now), 0)::HUGEINT AS q0, coalesce(sum(qty * 100) FILTER (now), 0)::HUGEINT AS q1,
           coalesce(sum(share_receivable * 100) FILTER (NOT now), 0)::HUGEINT AS r0,
           coalesce(sum(share_receivable * 100) FILTER (now), 0)::HUGEINT AS r1,
           coalesce(sum(profit * 100) FILTER (NOT now), 0)::HUGEINT AS p0, coalesce(sum(profit * 100) FILTER (now), 0)::HUGEINT AS p1
    FROM marked GROUP BY product_no
), parts AS (
    SELECT *, q0 > 0 AND q1 > 0 AS sold, p0 * (q1 - q0) AS volume, r1 * q0 - r0 * q1 AS price FROM sums
), effects AS (
    SELECT *, CASE WHEN sold THEN sign(volume) * ((2 * abs(volume) + q0) // (2 * q0)) ELSE 0 END AS v,
           CASE WHEN sold THEN sign(price) * ((2 * abs(price) + q0) // (2 * q0)) ELSE 0 END AS e
    FROM parts
)
SELECT product_no, p0 / 100 AS previous_profit, p1 / 100 AS profit, (p1 - p0) / 100 AS profit_change, v / 100 AS volume_effect,
       e / 100 AS price_effect, CASE WHEN sold THEN p1 - p0 - v - e ELSE 0 END / 100 AS cost_effect,
       CASE WHEN sold THEN 0 ELSE p1 - p0 END / 100 AS range_effect
FROM effects
