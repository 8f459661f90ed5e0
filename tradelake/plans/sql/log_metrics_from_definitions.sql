WITH r AS (
  SELECT DISTINCT * FROM worker_logs
), matched AS (
  SELECT 'worker_message_processed_count' AS metric, timestamp_utc, symbol, source_topic, NULL AS error_type, NULL AS v
  FROM r WHERE service = 'trade-push-worker' AND operation = 'process_message' AND status = 'ok'
  UNION ALL
  SELECT 'worker_message_error_count', timestamp_utc, NULL, source_topic, error_type, NULL
  FROM r WHERE service = 'trade-push-worker' AND operation = 'process_message' AND status = 'error'
  UNION ALL
  SELECT 'worker_processing_latency_ms', timestamp_utc, symbol, source_topic, NULL, processing_time_ms
  FROM r WHERE service = 'trade-push-worker' AND operation = 'process_message'
  UNION ALL
  SELECT 'silver_refresh_success_count', timestamp_utc, NULL, NULL, NULL, NULL
  FROM r WHERE service = 'rollup-refresh-job' AND status = 'ok'
  UNION ALL
  SELECT 'silver_refresh_error_count', timestamp_utc, NULL, NULL, error_type, NULL
  FROM r WHERE service = 'rollup-refresh-job' AND status = 'error'
  UNION ALL
  SELECT 'silver_refresh_latency_ms', timestamp_utc, NULL, NULL, NULL, processing_time_ms
  FROM r WHERE service = 'rollup-refresh-job'
)
SELECT metric, time_bucket(INTERVAL 60 SECONDS, timestamp_utc) AS period_start, symbol, source_topic, error_type,
       COUNT(*) AS count, MIN(v) AS min_value, AVG(v) AS mean_value, MAX(v) AS max_value
FROM matched GROUP BY ALL
