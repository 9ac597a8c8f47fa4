-- Current status of each batch: latest event, later lifecycle status on ties.
WITH e AS (SELECT DISTINCT * FROM batch_events),
r AS (SELECT *, list_position(['processing', 'validated', 'failed', 'committing', 'committed'], status) AS rk FROM e)
SELECT batch_no, arg_max(status, (event_time, rk)) AS status, MAX(event_time) AS status_time,
       MIN(event_time) AS first_seen, COUNT(*) AS events
FROM r GROUP BY batch_no
