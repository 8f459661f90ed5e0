SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS hour_start, COUNT(*) AS events,
       MIN(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS min_lag_seconds,
       AVG(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS mean_lag_seconds,
       MAX(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS max_lag_seconds,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) > 3600000000) AS over_hour
FROM stored_events GROUP BY 1
