WITH r AS (SELECT DISTINCT * FROM worker_logs),
c AS (SELECT CASE WHEN service = 'trade-push-worker' AND operation = 'process_message' AND status = 'ok' THEN 'worker_message_processed_count'
              WHEN service = 'trade-push-worker' AND operation = 'process_message' AND status = 'error' THEN 'worker_message_error_count'
              WHEN service = 'rollup-refresh-job' AND status = 'ok' THEN 'silver_refresh_success_count'
              WHEN service = 'rollup-refresh-job' AND status = 'error' THEN 'silver_refresh_error_count' END AS counter, to_timestamp(floor(epoch_us(timestamp_utc) / 60000000) * 60) AT TIME ZONE 'UTC' AS period_start FROM r),
k AS (SELECT * FROM c WHERE counter IS NOT NULL),
b AS (SELECT MIN(period_start) AS lo, MAX(period_start) AS hi FROM k),
names(counter) AS (VALUES ('worker_message_processed_count'), ('worker_message_error_count'),
                          ('silver_refresh_success_count'), ('silver_refresh_error_count')),
g AS (SELECT n.counter, p.period_start FROM names n,
        (SELECT unnest(generate_series(lo, hi, INTERVAL 60 SECOND)) AS period_start FROM b) p)
SELECT g.counter, g.period_start, CAST(COUNT(k.counter) AS BIGINT) AS count
FROM g LEFT JOIN k ON k.counter = g.counter AND k.period_start = g.period_start
GROUP BY g.counter, g.period_start
