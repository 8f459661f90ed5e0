SELECT event_id, symbol, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS lag_seconds,
       CAST(round_even(CAST(epoch_us(ingested_at) - epoch_us(event_timestamp) AS DECIMAL(38,0)) / 1000, 0) AS BIGINT) AS lag_ms_rounded
FROM stored_events
