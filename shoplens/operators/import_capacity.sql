WITH imported AS (
    SELECT batch_no, min(event_time) AS started, coalesce(max(total_rows), 0) AS rows,
           arg_max(status, (event_time, list_position(['processing', 'validated', 'failed', 'committing', 'committed'], status))) AS status,
           date_diff('microsecond', min(event_time) FILTER (status = 'processing'),
                     min(event_time) FILTER (status IN ('validated', 'failed'))) / 1e6 AS parse,
           date_diff('microsecond', min(event_time) FILTER (status = 'committing'),
                     min(event_time) FILTER (status = 'committed')) / 1e6 AS commit
    FROM batch_events GROUP BY batch_no
)
SELECT date_trunc('month', started)::DATE AS month, count(*) AS batches, count(*) FILTER (status = 'committed') AS committed,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status NOT IN ('committed', 'failed')) AS unfinished,
       100.0 * failed / batches AS failed_pct, sum(rows)::BIGINT AS rows,
       median(parse) AS parse_seconds_median, max(parse) AS parse_seconds_max,
       median(commit) AS commit_seconds_median, max(commit) AS commit_seconds_max
FROM imported GROUP BY month
