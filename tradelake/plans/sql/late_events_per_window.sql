SELECT symbol, date_trunc('minute', event_timestamp AT TIME ZONE 'UTC') AS window_start,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) > 60000000) AS late_events,
       MAX(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS max_lag_seconds,
       MAX(ingested_at AT TIME ZONE 'UTC') AS last_ingested_at
FROM stored_events GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) > 60000000) > 0
