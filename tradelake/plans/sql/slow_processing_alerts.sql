WITH r AS (SELECT DISTINCT * FROM worker_logs),
t AS (SELECT CASE service WHEN 'trade-push-worker' THEN 'slow_messages' WHEN 'rollup-refresh-job' THEN 'slow_refresh' END AS rule,
             CASE service WHEN 'trade-push-worker' THEN 2000.0 WHEN 'rollup-refresh-job' THEN 5000.0 END AS lim,
             to_timestamp(floor(epoch_us(timestamp_utc) / 300000000) * 300) AT TIME ZONE 'UTC' AS period_start, processing_time_ms
      FROM r),
n AS (SELECT rule, lim, period_start, processing_time_ms,
             ROW_NUMBER() OVER (PARTITION BY rule, period_start ORDER BY processing_time_ms) AS pos,
             COUNT(*) OVER (PARTITION BY rule, period_start) AS cnt
      FROM t WHERE rule IS NOT NULL)
SELECT rule, period_start, cnt AS records, processing_time_ms AS p95_ms
FROM n WHERE pos = CAST(ceil(cnt * 95 / 100.0) AS BIGINT) AND processing_time_ms > lim
