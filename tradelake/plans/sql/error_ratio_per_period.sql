WITH r AS (SELECT DISTINCT * FROM worker_logs WHERE service = 'trade-push-worker'),
c AS (SELECT to_timestamp(floor(epoch_us(timestamp_utc) / 3600000000) * 3600) AT TIME ZONE 'UTC' AS period_start, status FROM r),
b AS (SELECT MIN(period_start) AS lo, MAX(period_start) AS hi FROM c),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 3600 SECOND)) AS period_start FROM b),
a AS (SELECT g.period_start, COUNT(*) FILTER (WHERE c.status = 'ok') AS ok,
             COUNT(*) FILTER (WHERE c.status = 'error') AS errors
      FROM g LEFT JOIN c ON c.period_start = g.period_start GROUP BY g.period_start)
SELECT period_start, ok, errors, CASE WHEN ok + errors > 0 THEN errors / (ok + errors) END AS error_ratio FROM a
