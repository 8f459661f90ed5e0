WITH r AS (SELECT DISTINCT * FROM worker_logs),
c AS (SELECT CASE WHEN service = 'trade-push-worker' AND operation = 'process_message' AND status = 'ok' THEN 'worker_message_processed_count'
              WHEN service = 'trade-push-worker' AND operation = 'process_message' AND status = 'error' THEN 'worker_message_error_count'
              WHEN service = 'rollup-refresh-job' AND status = 'ok' THEN 'silver_refresh_success_count'
              WHEN service = 'rollup-refresh-job' AND status = 'error' THEN 'silver_refresh_error_count' END AS counter FROM r),
names(counter) AS (VALUES ('worker_message_processed_count'), ('worker_message_error_count'),
                          ('silver_refresh_success_count'), ('silver_refresh_error_count'))
SELECT n.counter, CAST(COUNT(c.counter) AS BIGINT) AS total
FROM names n LEFT JOIN c ON c.counter = n.counter GROUP BY n.counter
