SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, source_topic,
       COUNT(*) AS events, COUNT(DISTINCT symbol) AS symbols,
       MIN(ingested_at AT TIME ZONE 'UTC') AS first_ingested_at, MAX(ingested_at AT TIME ZONE 'UTC') AS last_ingested_at
FROM stored_events GROUP BY 1, 2
