WITH c AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, symbol, COUNT(*) AS trades FROM stored_events GROUP BY 1, 2),
r AS (
  SELECT day, symbol, trades,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY trades DESC, symbol COLLATE "C") AS rank,
         trades / SUM(trades) OVER (PARTITION BY day) AS share
  FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, trades, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 5
