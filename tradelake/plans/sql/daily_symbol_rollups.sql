SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, symbol, COUNT(*) AS event_count,
       CAST(CAST(((2 * CAST(SUM(CAST(price AS DECIMAL(38,8)) * 100000000) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS avg_price,
       CAST(SUM(quantity) AS DECIMAL(18,8)) AS total_quantity,
       MIN(event_timestamp AT TIME ZONE 'UTC') AS first_event_timestamp, MAX(event_timestamp AT TIME ZONE 'UTC') AS last_event_timestamp
FROM stored_events GROUP BY 1, 2
