-- Lines per batch and lines whose stored profit differs from the profit formula.
SELECT batch_no, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE profit IS DISTINCT FROM share_receivable - cost - freight - aux_material - share_cost)
         AS mismatched
FROM order_lines GROUP BY batch_no
