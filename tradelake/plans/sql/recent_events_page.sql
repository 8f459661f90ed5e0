SELECT CAST(ROW_NUMBER() OVER (ORDER BY ingested_at DESC, event_id COLLATE "C" DESC) AS BIGINT) AS position,
       event_id, symbol, event_type, CAST(price AS DOUBLE) AS price, CAST(quantity AS DOUBLE) AS quantity,
       event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, ingested_at AT TIME ZONE 'UTC' AS ingested_at, source_topic
FROM stored_events ORDER BY position LIMIT 100 OFFSET 250
