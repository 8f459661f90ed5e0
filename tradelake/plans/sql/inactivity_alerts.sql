WITH t AS (
  SELECT DISTINCT CASE WHEN service = 'trade-push-worker' AND status = 'ok' THEN 'no_messages'
                       WHEN service = 'rollup-refresh-job' THEN 'no_refresh' END AS rule,
         timestamp_utc AT TIME ZONE 'UTC' AS ts
  FROM worker_logs),
p AS (SELECT rule, ts, LAG(ts) OVER (PARTITION BY rule ORDER BY ts) AS prev FROM t WHERE rule IS NOT NULL)
SELECT rule, prev AS silent_from, ts AS silent_until, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM p WHERE prev IS NOT NULL
  AND (epoch_us(ts) - epoch_us(prev)) / 1e6 > CASE rule WHEN 'no_messages' THEN 900 ELSE 1800 END
