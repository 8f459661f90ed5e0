WITH refresh AS (
  SELECT MAX(epoch_us(timestamp_utc) - CAST(round(processing_time_ms * 1000) AS BIGINT)) AS began
  FROM worker_logs WHERE service = 'rollup-refresh-job' AND status = 'ok'
), e AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS window_date, ingested_at,
         COALESCE(epoch_us(ingested_at) <= began, FALSE) AS reflected
  FROM stored_events, refresh
)
SELECT window_date, COUNT(*) AS events, MAX(ingested_at) FILTER (WHERE reflected) AS reflected_ingested_at,
       MAX(ingested_at) AS latest_ingested_at, COUNT(*) FILTER (WHERE NOT reflected) AS pending_events,
       COUNT(*) FILTER (WHERE NOT reflected) > 0 AS stale
FROM e GROUP BY 1
