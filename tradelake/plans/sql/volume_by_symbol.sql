SELECT symbol, COUNT(*) AS trades, CAST(SUM(quantity) AS DECIMAL(28,8)) AS total_quantity,
       COUNT(DISTINCT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       MIN(event_timestamp AT TIME ZONE 'UTC') AS first_event_timestamp, MAX(event_timestamp AT TIME ZONE 'UTC') AS last_event_timestamp
FROM stored_events GROUP BY symbol
