SELECT timestamp_utc AT TIME ZONE 'UTC' AS timestamp_utc, service, component, operation, status, event_id, symbol, source_topic,
       processing_time_ms, error_type, error_message
FROM worker_logs
WHERE service = 'trade-push-worker' AND status = 'ok' AND starts_with(event_id, 'loadtest-1000-')
  AND timestamp_utc >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND timestamp_utc < TIMESTAMPTZ '2026-03-09 00:00:00+00'
