-- Lines per batch by whole months between ship month and the batch's commit month.
WITH c AS (SELECT batch_no, MIN(create_time) AS first_commit FROM order_lines GROUP BY batch_no)
SELECT o.batch_no,
       CAST((year(c.first_commit) * 12 + month(c.first_commit)) - (year(o.ship_time) * 12 + month(o.ship_time)) AS INTEGER)
         AS lag_months,
       COUNT(*) AS lines
FROM order_lines o JOIN c USING (batch_no) GROUP BY 1, 2
