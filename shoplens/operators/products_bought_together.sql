WITH bought AS (
    SELECT DISTINCT order_no, product_no FROM order_lines WHERE qty > 0 AND order_no <> '' AND product_no <> ''
), orders AS (
    SELECT product_no, count(*) AS n FROM bought GROUP BY product_no
), pairs AS (
    SELECT a.product_no AS product_a, b.product_no AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_no = b.order_no AND a.product_no < b.product_no
    GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_no) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN orders a ON a.product_no = product_a JOIN orders b ON b.product_no = product_b
