WITH w AS (
  SELECT symbol, date_trunc('minute', event_timestamp AT TIME ZONE 'UTC') AS window_start, COUNT(*) AS event_count,
         CAST(SUM(quantity) AS DECIMAL(18,8)) AS total_quantity
  FROM stored_events GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY event_count DESC, window_start, symbol COLLATE "C") AS INTEGER) AS rank,
       symbol, window_start, event_count, total_quantity
FROM w ORDER BY rank LIMIT 10
