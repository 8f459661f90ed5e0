WITH t AS (SELECT DISTINCT symbol, event_timestamp AT TIME ZONE 'UTC' AS ts FROM stored_events),
p AS (SELECT symbol, ts, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM t)
SELECT symbol, prev AS silent_from, ts AS silent_until, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM p WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 1e6 > 3600
