WITH r AS (SELECT DISTINCT * FROM worker_logs),
c AS (SELECT CASE WHEN service = 'trade-push-worker' AND operation = 'process_message' AND status = 'ok' THEN 'worker_message_processed_count'
              WHEN service = 'trade-push-worker' AND operation = 'process_message' AND status = 'error' THEN 'worker_message_error_count'
              WHEN service = 'rollup-refresh-job' AND status = 'ok' THEN 'silver_refresh_success_count'
              WHEN service = 'rollup-refresh-job' AND status = 'error' THEN 'silver_refresh_error_count' END AS counter, to_timestamp(floor(epoch_us(timestamp_utc) / 300000000) * 300) AT TIME ZONE 'UTC' AS period_start FROM r)
SELECT CASE counter WHEN 'worker_message_error_count' THEN 'ingest_errors' ELSE 'refresh_errors' END AS rule,
       period_start, COUNT(*) AS error_count
FROM c WHERE counter IN ('worker_message_error_count', 'silver_refresh_error_count')
GROUP BY 1, 2 HAVING COUNT(*) > 0
