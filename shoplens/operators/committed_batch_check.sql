-- Rows logged by each batch's latest committed event against lines present in order_lines.
WITH l AS (SELECT batch_no, CAST(arg_max(success_rows, (event_time, success_rows)) AS BIGINT) AS logged_rows
           FROM batch_events WHERE status = 'committed' GROUP BY 1),
f AS (SELECT batch_no, COUNT(*) AS fact_rows FROM order_lines GROUP BY 1)
SELECT COALESCE(l.batch_no, f.batch_no) AS batch_no, l.logged_rows, COALESCE(f.fact_rows, 0) AS fact_rows,
       COALESCE(l.logged_rows IS NOT NULL AND f.fact_rows IS NOT NULL AND l.logged_rows = f.fact_rows, false) AS ok
FROM l FULL JOIN f ON l.batch_no = f.batch_no
