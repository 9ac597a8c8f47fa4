-- The fifty most recently started batches with their current status.
WITH e AS (SELECT DISTINCT * FROM batch_events),
r AS (SELECT *, list_position(['processing', 'validated', 'failed', 'committing', 'committed'], status) AS rk FROM e),
s AS (SELECT batch_no, MIN(event_time) AS import_time, arg_max(status, (event_time, rk)) AS status FROM r GROUP BY 1)
SELECT * FROM s ORDER BY import_time DESC, batch_no DESC LIMIT 50
